SELECT * FROM d_norm
