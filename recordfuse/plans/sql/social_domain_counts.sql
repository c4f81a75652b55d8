SELECT domain, count(*) AS number FROM s_norm WHERE domain IS NOT NULL GROUP BY domain
