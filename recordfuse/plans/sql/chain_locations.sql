SELECT domain, name, count(*) AS rows, count(DISTINCT address) AS addresses, count(DISTINCT city) AS cities
FROM d_clean WHERE name IS NOT NULL
GROUP BY domain, name HAVING count(DISTINCT address) >= 2
