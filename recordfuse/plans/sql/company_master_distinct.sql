SELECT DISTINCT * FROM master
