SELECT * FROM borders
