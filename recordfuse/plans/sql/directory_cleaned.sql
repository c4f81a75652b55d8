SELECT * FROM d_clean
