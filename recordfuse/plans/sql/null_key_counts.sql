SELECT (SELECT count(*) FROM d_norm WHERE name IS NULL) AS directory_null_name,
       (SELECT count(*) FROM d_norm WHERE domain IS NULL) AS directory_null_domain,
       (SELECT count(*) FROM s_norm WHERE domain IS NULL) AS social_null_domain
