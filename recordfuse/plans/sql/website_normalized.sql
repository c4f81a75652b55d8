SELECT * FROM w_norm
