SELECT * FROM nightly
