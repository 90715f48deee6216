SELECT * FROM regulars
