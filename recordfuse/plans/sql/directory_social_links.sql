SELECT * FROM ds_links
