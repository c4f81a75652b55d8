SELECT 'directory' AS source, count(DISTINCT domain)::DOUBLE AS distinct_domains FROM d_clean
UNION ALL SELECT 'social', count(DISTINCT domain)::DOUBLE FROM s_clean
UNION ALL SELECT 'website', count(DISTINCT root_domain)::DOUBLE FROM w_clean
