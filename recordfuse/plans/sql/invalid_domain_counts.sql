SELECT 'directory' AS source, count(*) FILTER (WHERE NOT contains(domain, '.')) AS dotless
FROM d_counted WHERE NOT (number > 1 AND name IS NULL)
UNION ALL
SELECT 'social', count(*) FILTER (WHERE domain IS NOT NULL AND NOT contains(domain, '.')) FROM s_norm
UNION ALL
SELECT 'website', count(*) FILTER (WHERE root_domain IS NOT NULL AND NOT contains(root_domain, '.')) FROM w_norm
