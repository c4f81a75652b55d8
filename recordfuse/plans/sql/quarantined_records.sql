SELECT 'directory' AS source,
       CASE WHEN domain IS NULL THEN 'missing_domain'
            WHEN name IS NULL AND number > 1 THEN 'nameless_shared_domain'
            ELSE 'invalid_domain' END AS reason,
       domain, name
FROM (SELECT d_norm.*, d_counts.number FROM d_norm LEFT JOIN d_counts ON d_norm.domain = d_counts.domain) AS d
WHERE domain IS NULL OR (name IS NULL AND number > 1) OR NOT contains(domain, '.')
UNION ALL
SELECT 'social', CASE WHEN domain IS NULL THEN 'missing_domain' ELSE 'invalid_domain' END, domain, name
FROM s_norm WHERE domain IS NULL OR NOT contains(domain, '.')
UNION ALL
SELECT 'website', CASE WHEN root_domain IS NULL THEN 'missing_domain' ELSE 'invalid_domain' END, root_domain, site_name
FROM w_norm WHERE root_domain IS NULL OR NOT contains(root_domain, '.')
