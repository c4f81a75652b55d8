SELECT * FROM s_clean
