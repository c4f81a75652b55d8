SELECT d_domain AS domain, 'city' AS field, s_city AS social_value, w_main_city AS website_value FROM links
WHERE d_domain IS NOT NULL AND s_domain IS NOT NULL AND w_root_domain IS NOT NULL
  AND s_city IS NOT NULL AND w_main_city IS NOT NULL AND s_city <> w_main_city
UNION ALL
SELECT d_domain AS domain, 'phone' AS field, s_phone AS social_value, w_phone AS website_value FROM links
WHERE d_domain IS NOT NULL AND s_domain IS NOT NULL AND w_root_domain IS NOT NULL
  AND s_phone IS NOT NULL AND w_phone IS NOT NULL AND s_phone <> w_phone
UNION ALL
SELECT d_domain AS domain, 'country_name' AS field, s_country_name AS social_value, w_main_country AS website_value FROM links
WHERE d_domain IS NOT NULL AND s_domain IS NOT NULL AND w_root_domain IS NOT NULL
  AND s_country_name IS NOT NULL AND w_main_country IS NOT NULL AND s_country_name <> w_main_country
UNION ALL
SELECT d_domain AS domain, 'region_name' AS field, s_region_name AS social_value, w_main_region AS website_value FROM links
WHERE d_domain IS NOT NULL AND s_domain IS NOT NULL AND w_root_domain IS NOT NULL
  AND s_region_name IS NOT NULL AND w_main_region IS NOT NULL AND s_region_name <> w_main_region
UNION ALL
SELECT d_domain AS domain, 'name' AS field, s_name AS social_value, w_site_name AS website_value FROM links
WHERE d_domain IS NOT NULL AND s_domain IS NOT NULL AND w_root_domain IS NOT NULL
  AND s_name IS NOT NULL AND w_site_name IS NOT NULL AND s_name <> w_site_name
