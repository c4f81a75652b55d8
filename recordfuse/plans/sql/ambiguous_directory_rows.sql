SELECT * FROM d_counted WHERE name IS NULL AND number > 1
