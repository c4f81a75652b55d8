SELECT 'directory' AS source, count(*) AS rows, count(*) FILTER (WHERE domain IS NULL) AS missing,
       count(*) FILTER (WHERE domain IS NOT NULL AND NOT contains(domain, '.')) AS dotless,
       count(*) FILTER (WHERE starts_with(domain, 'www.')) AS www,
       count(*) FILTER (WHERE contains(domain, '://')) AS scheme,
       count(*) FILTER (WHERE contains(CASE WHEN contains(domain, '://') THEN substr(domain, strpos(domain, '://') + 3) ELSE domain END, '/')) AS path FROM d_norm
UNION ALL
SELECT 'social' AS source, count(*) AS rows, count(*) FILTER (WHERE domain IS NULL) AS missing,
       count(*) FILTER (WHERE domain IS NOT NULL AND NOT contains(domain, '.')) AS dotless,
       count(*) FILTER (WHERE starts_with(domain, 'www.')) AS www,
       count(*) FILTER (WHERE contains(domain, '://')) AS scheme,
       count(*) FILTER (WHERE contains(CASE WHEN contains(domain, '://') THEN substr(domain, strpos(domain, '://') + 3) ELSE domain END, '/')) AS path FROM s_norm
UNION ALL
SELECT 'website' AS source, count(*) AS rows, count(*) FILTER (WHERE root_domain IS NULL) AS missing,
       count(*) FILTER (WHERE root_domain IS NOT NULL AND NOT contains(root_domain, '.')) AS dotless,
       count(*) FILTER (WHERE starts_with(root_domain, 'www.')) AS www,
       count(*) FILTER (WHERE contains(root_domain, '://')) AS scheme,
       count(*) FILTER (WHERE contains(CASE WHEN contains(root_domain, '://') THEN substr(root_domain, strpos(root_domain, '://') + 3) ELSE root_domain END, '/')) AS path FROM w_norm
