SELECT s_norm.*, c.number
FROM s_norm JOIN (SELECT domain, count(*) AS number FROM s_norm WHERE domain IS NOT NULL GROUP BY domain) AS c
  ON s_norm.domain = c.domain
WHERE s_norm.name IS NULL AND c.number > 1
