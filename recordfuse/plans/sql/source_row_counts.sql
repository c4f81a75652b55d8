SELECT r.source, r.read, r.read - coalesce(q.removed, 0) AS kept, coalesce(q.removed, 0) AS removed,
       coalesce(q.missing_domain, 0) AS missing_domain, coalesce(q.nameless_shared_domain, 0) AS nameless_shared_domain,
       coalesce(q.invalid_domain, 0) AS invalid_domain
FROM (SELECT 'directory' AS source, count(*) AS read FROM directory_listings
      UNION ALL SELECT 'social', count(*) FROM social_pages
      UNION ALL SELECT 'website', count(*) FROM website_profiles) AS r
LEFT JOIN (
    SELECT source, count(*) AS removed,
           count(*) FILTER (WHERE reason = 'missing_domain') AS missing_domain,
           count(*) FILTER (WHERE reason = 'nameless_shared_domain') AS nameless_shared_domain,
           count(*) FILTER (WHERE reason = 'invalid_domain') AS invalid_domain
    FROM (
        SELECT 'directory' AS source,
               CASE WHEN domain IS NULL THEN 'missing_domain'
                    WHEN name IS NULL AND number > 1 THEN 'nameless_shared_domain'
                    ELSE 'invalid_domain' END AS reason
        FROM (SELECT d_norm.*, d_counts.number FROM d_norm LEFT JOIN d_counts ON d_norm.domain = d_counts.domain) AS d
        WHERE domain IS NULL OR (name IS NULL AND number > 1) OR NOT contains(domain, '.')
        UNION ALL
        SELECT 'social', CASE WHEN domain IS NULL THEN 'missing_domain' ELSE 'invalid_domain' END
        FROM s_norm WHERE domain IS NULL OR NOT contains(domain, '.')
        UNION ALL
        SELECT 'website', CASE WHEN root_domain IS NULL THEN 'missing_domain' ELSE 'invalid_domain' END
        FROM w_norm WHERE root_domain IS NULL OR NOT contains(root_domain, '.')
    ) AS q0 GROUP BY source
) AS q ON r.source = q.source
