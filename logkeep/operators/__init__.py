"""DataFrame transformations. They modify no tables or files, so any job can be previewed."""
