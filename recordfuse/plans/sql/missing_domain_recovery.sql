, r AS (
    SELECT *, nullif(lower(name), '') AS k, regexp_replace(phone, '[^0-9]', '', 'g') AS p,
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(domain, '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '(?s)[/?#].*', ''), ':[0-9]*$', ''), '^www\.', '') AS f
    FROM (SELECT 'directory' AS source, name, phone, domain FROM d_norm
          UNION ALL SELECT 'social', name, phone, domain FROM s_norm
          UNION ALL SELECT 'website', site_name, phone, root_domain FROM w_norm)
), found AS (
    SELECT k, right(p, 9) AS p, count(DISTINCT f) AS n, min(f) AS f
    FROM (SELECT k, p, CASE WHEN f = '' THEN domain ELSE f END AS f FROM r WHERE contains(domain, '.') AND length(p) >= 9)
    WHERE contains(f, '.') GROUP BY ALL
)
SELECT source, name, phone, coalesce(n, 0) AS candidates, CASE WHEN n = 1 THEN found.f END AS recovered_domain
FROM r LEFT JOIN found ON r.k = found.k AND length(r.p) >= 9 AND right(r.p, 9) = found.p
WHERE domain IS NULL OR NOT contains(domain, '.')
