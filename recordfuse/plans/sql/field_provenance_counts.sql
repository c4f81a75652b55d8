SELECT field, winner, count(*) AS rows FROM (
SELECT 'phone_country_code' AS field, CASE WHEN s_phone_country_code IS NOT NULL THEN 's.phone_country_code' ELSE 'none' END AS winner FROM links
UNION ALL
SELECT 'description' AS field, CASE WHEN s_description IS NOT NULL THEN 's.description' WHEN d_text IS NOT NULL THEN 'd.text' ELSE 'none' END AS winner FROM links
UNION ALL
SELECT 'zip_code' AS field, CASE WHEN d_zip_code IS NOT NULL THEN 'd.zip_code' WHEN s_zip_code IS NOT NULL THEN 's.zip_code' ELSE 'none' END AS winner FROM links
UNION ALL
SELECT 'region_code' AS field, CASE WHEN d_region_code IS NOT NULL THEN 'd.region_code' WHEN s_region_code IS NOT NULL THEN 's.region_code' ELSE 'none' END AS winner FROM links
UNION ALL
SELECT 'region_name' AS field, CASE WHEN d_region_name IS NOT NULL THEN 'd.region_name' WHEN w_main_region IS NOT NULL THEN 'w.main_region' WHEN s_region_name IS NOT NULL THEN 's.region_name' ELSE 'none' END AS winner FROM links
UNION ALL
SELECT 'city' AS field, CASE WHEN d_city IS NOT NULL THEN 'd.city' WHEN w_main_city IS NOT NULL THEN 'w.main_city' WHEN s_city IS NOT NULL THEN 's.city' ELSE 'none' END AS winner FROM links
UNION ALL
SELECT 'country_code' AS field, CASE WHEN d_country_code IS NOT NULL THEN 'd.country_code' WHEN s_country_code IS NOT NULL THEN 's.country_code' ELSE 'none' END AS winner FROM links
UNION ALL
SELECT 'country_name' AS field, CASE WHEN d_country_name IS NOT NULL THEN 'd.country_name' WHEN w_main_country IS NOT NULL THEN 'w.main_country' WHEN s_country_name IS NOT NULL THEN 's.country_name' ELSE 'none' END AS winner FROM links
UNION ALL
SELECT 'address' AS field, CASE WHEN d_address IS NOT NULL THEN 'd.address' WHEN s_address IS NOT NULL THEN 's.address' WHEN d_raw_address IS NOT NULL THEN 'd.raw_address' ELSE 'none' END AS winner FROM links
UNION ALL
SELECT 'domain' AS field, CASE WHEN d_domain IS NOT NULL THEN 'd.domain' WHEN w_root_domain IS NOT NULL THEN 'w.root_domain' WHEN s_domain IS NOT NULL THEN 's.domain' ELSE 'none' END AS winner FROM links
UNION ALL
SELECT 'phone' AS field, CASE WHEN d_phone IS NOT NULL THEN 'd.phone' WHEN w_phone IS NOT NULL THEN 'w.phone' WHEN s_phone IS NOT NULL THEN 's.phone' WHEN d_raw_phone IS NOT NULL THEN 'd.raw_phone' ELSE 'none' END AS winner FROM links
UNION ALL
SELECT 'name' AS field, CASE WHEN d_name IS NOT NULL THEN 'd.name' WHEN w_site_name IS NOT NULL THEN 'w.site_name' WHEN s_name IS NOT NULL THEN 's.name' WHEN w_legal_name IS NOT NULL THEN 'w.legal_name' ELSE 'none' END AS winner FROM links
) AS p GROUP BY field, winner
