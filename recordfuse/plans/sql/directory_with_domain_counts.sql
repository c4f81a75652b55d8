SELECT * FROM d_counted
