SELECT DISTINCT * FROM attributed
