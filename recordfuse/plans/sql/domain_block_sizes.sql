SELECT coalesce(d.domain, s.domain, w.domain) AS domain,
       coalesce(d.n, 0) AS d_rows, coalesce(s.n, 0) AS s_rows, coalesce(w.n, 0) AS w_rows,
       coalesce(d.n, 0) * coalesce(s.n, 0) AS ds_pairs, coalesce(d.n, 0) * coalesce(w.n, 0) AS dw_pairs
FROM (SELECT domain, count(*) AS n FROM d_clean GROUP BY domain) AS d
FULL OUTER JOIN (SELECT domain, count(*) AS n FROM s_clean GROUP BY domain) AS s ON d.domain = s.domain
FULL OUTER JOIN (SELECT root_domain AS domain, count(*) AS n FROM w_clean GROUP BY root_domain) AS w
  ON coalesce(d.domain, s.domain) = w.domain
