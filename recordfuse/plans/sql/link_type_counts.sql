SELECT concat_ws('+', CASE WHEN d_domain IS NOT NULL THEN 'D' END, CASE WHEN s_domain IS NOT NULL THEN 'S' END, CASE WHEN w_root_domain IS NOT NULL THEN 'W' END) AS link_type, count(*) AS rows FROM links GROUP BY 1
