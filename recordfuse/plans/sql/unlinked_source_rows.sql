SELECT source, cleaned, alone,
       CASE WHEN cleaned > 0 THEN 1.0 - alone / cleaned END::DOUBLE AS linked_share
FROM (
    SELECT 'directory' AS source, (SELECT count(*) FROM d_clean) AS cleaned,
           (SELECT count(*) FROM links WHERE concat_ws('+', CASE WHEN d_domain IS NOT NULL THEN 'D' END, CASE WHEN s_domain IS NOT NULL THEN 'S' END, CASE WHEN w_root_domain IS NOT NULL THEN 'W' END) = 'D') AS alone
    UNION ALL
    SELECT 'social', (SELECT count(*) FROM s_clean), (SELECT count(*) FROM links WHERE concat_ws('+', CASE WHEN d_domain IS NOT NULL THEN 'D' END, CASE WHEN s_domain IS NOT NULL THEN 'S' END, CASE WHEN w_root_domain IS NOT NULL THEN 'W' END) = 'S')
    UNION ALL
    SELECT 'website', (SELECT count(*) FROM w_clean), (SELECT count(*) FROM links WHERE concat_ws('+', CASE WHEN d_domain IS NOT NULL THEN 'D' END, CASE WHEN s_domain IS NOT NULL THEN 'S' END, CASE WHEN w_root_domain IS NOT NULL THEN 'W' END) = 'W')
) AS t
