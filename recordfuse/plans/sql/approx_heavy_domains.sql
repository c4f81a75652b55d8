SELECT domain, rows::DOUBLE AS est_rows, rows / (SELECT count(*) FROM d_clean) AS share
FROM (SELECT domain, count(*) AS rows FROM d_clean GROUP BY domain) AS c
WHERE rows >= 0.01 * (SELECT count(*) FROM d_clean)
