SELECT * FROM d_norm WHERE name IS NULL
