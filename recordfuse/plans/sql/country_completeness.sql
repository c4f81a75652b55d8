SELECT count(*) FILTER (WHERE country_code IS NOT NULL AND country_name IS NULL) AS code_without_name,
       count(*) FILTER (WHERE country_name IS NOT NULL AND country_code IS NULL) AS name_without_code
FROM d_counted WHERE NOT (number > 1 AND name IS NULL)
