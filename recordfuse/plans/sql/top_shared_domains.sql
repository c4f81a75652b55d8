SELECT CAST(row_number() OVER (ORDER BY rows DESC, domain) AS INTEGER) AS rank, domain, rows
FROM (SELECT domain, count(*) AS rows FROM d_clean GROUP BY domain) AS c
ORDER BY rows DESC, domain
LIMIT 20
