SELECT domain, count(*) AS rows, count(DISTINCT name) AS distinct_names FROM master GROUP BY domain HAVING count(*) > 1
