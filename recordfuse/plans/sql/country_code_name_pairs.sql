SELECT country_code, country_name, count(*) AS rows FROM master GROUP BY country_code, country_name
