SELECT * FROM cutoffs
