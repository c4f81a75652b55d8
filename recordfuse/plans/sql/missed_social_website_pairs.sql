SELECT s.domain, s.social_only, w.website_only
FROM (SELECT s_domain AS domain, count(*) AS social_only FROM links WHERE concat_ws('+', CASE WHEN d_domain IS NOT NULL THEN 'D' END, CASE WHEN s_domain IS NOT NULL THEN 'S' END, CASE WHEN w_root_domain IS NOT NULL THEN 'W' END) = 'S' GROUP BY s_domain) AS s
JOIN (SELECT w_root_domain AS domain, count(*) AS website_only FROM links WHERE concat_ws('+', CASE WHEN d_domain IS NOT NULL THEN 'D' END, CASE WHEN s_domain IS NOT NULL THEN 'S' END, CASE WHEN w_root_domain IS NOT NULL THEN 'W' END) = 'W' GROUP BY w_root_domain) AS w
  ON s.domain = w.domain
