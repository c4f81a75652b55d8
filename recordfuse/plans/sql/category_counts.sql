SELECT c AS category, count(*) AS occurrences FROM master, unnest(categories) AS t(c) GROUP BY c
