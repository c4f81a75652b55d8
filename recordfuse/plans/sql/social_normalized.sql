SELECT * FROM s_norm
