SELECT * FROM w_clean
