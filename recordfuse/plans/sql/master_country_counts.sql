SELECT country_name, count(*) AS rows, count(DISTINCT domain) AS domains FROM master GROUP BY country_name
