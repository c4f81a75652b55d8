SELECT 'directory' AS source, 'address' AS "column", count(*) AS rows, count(*) - count(address) AS nulls,
       count(*) FILTER (WHERE address = '') AS blanks, count(DISTINCT address) AS distinct_values FROM d_norm
UNION ALL
SELECT 'directory' AS source, 'category' AS "column", count(*) AS rows, count(*) - count(category) AS nulls,
       count(*) FILTER (WHERE category = '') AS blanks, count(DISTINCT category) AS distinct_values FROM d_norm
UNION ALL
SELECT 'directory' AS source, 'city' AS "column", count(*) AS rows, count(*) - count(city) AS nulls,
       count(*) FILTER (WHERE city = '') AS blanks, count(DISTINCT city) AS distinct_values FROM d_norm
UNION ALL
SELECT 'directory' AS source, 'country_code' AS "column", count(*) AS rows, count(*) - count(country_code) AS nulls,
       count(*) FILTER (WHERE country_code = '') AS blanks, count(DISTINCT country_code) AS distinct_values FROM d_norm
UNION ALL
SELECT 'directory' AS source, 'country_name' AS "column", count(*) AS rows, count(*) - count(country_name) AS nulls,
       count(*) FILTER (WHERE country_name = '') AS blanks, count(DISTINCT country_name) AS distinct_values FROM d_norm
UNION ALL
SELECT 'directory' AS source, 'name' AS "column", count(*) AS rows, count(*) - count(name) AS nulls,
       count(*) FILTER (WHERE name = '') AS blanks, count(DISTINCT name) AS distinct_values FROM d_norm
UNION ALL
SELECT 'directory' AS source, 'phone' AS "column", count(*) AS rows, count(*) - count(phone) AS nulls,
       count(*) FILTER (WHERE phone = '') AS blanks, count(DISTINCT phone) AS distinct_values FROM d_norm
UNION ALL
SELECT 'directory' AS source, 'phone_country_code' AS "column", count(*) AS rows, count(*) - count(phone_country_code) AS nulls,
       count(*) FILTER (WHERE phone_country_code = '') AS blanks, count(DISTINCT phone_country_code) AS distinct_values FROM d_norm
UNION ALL
SELECT 'directory' AS source, 'raw_address' AS "column", count(*) AS rows, count(*) - count(raw_address) AS nulls,
       count(*) FILTER (WHERE raw_address = '') AS blanks, count(DISTINCT raw_address) AS distinct_values FROM d_norm
UNION ALL
SELECT 'directory' AS source, 'raw_phone' AS "column", count(*) AS rows, count(*) - count(raw_phone) AS nulls,
       count(*) FILTER (WHERE raw_phone = '') AS blanks, count(DISTINCT raw_phone) AS distinct_values FROM d_norm
UNION ALL
SELECT 'directory' AS source, 'region_code' AS "column", count(*) AS rows, count(*) - count(region_code) AS nulls,
       count(*) FILTER (WHERE region_code = '') AS blanks, count(DISTINCT region_code) AS distinct_values FROM d_norm
UNION ALL
SELECT 'directory' AS source, 'region_name' AS "column", count(*) AS rows, count(*) - count(region_name) AS nulls,
       count(*) FILTER (WHERE region_name = '') AS blanks, count(DISTINCT region_name) AS distinct_values FROM d_norm
UNION ALL
SELECT 'directory' AS source, 'text' AS "column", count(*) AS rows, count(*) - count(text) AS nulls,
       count(*) FILTER (WHERE text = '') AS blanks, count(DISTINCT text) AS distinct_values FROM d_norm
UNION ALL
SELECT 'directory' AS source, 'zip_code' AS "column", count(*) AS rows, count(*) - count(zip_code) AS nulls,
       count(*) FILTER (WHERE zip_code = '') AS blanks, count(DISTINCT zip_code) AS distinct_values FROM d_norm
UNION ALL
SELECT 'directory' AS source, 'domain' AS "column", count(*) AS rows, count(*) - count(domain) AS nulls,
       count(*) FILTER (WHERE domain = '') AS blanks, count(DISTINCT domain) AS distinct_values FROM d_norm
UNION ALL
SELECT 'social' AS source, 'domain' AS "column", count(*) AS rows, count(*) - count(domain) AS nulls,
       count(*) FILTER (WHERE domain = '') AS blanks, count(DISTINCT domain) AS distinct_values FROM s_norm
UNION ALL
SELECT 'social' AS source, 'address' AS "column", count(*) AS rows, count(*) - count(address) AS nulls,
       count(*) FILTER (WHERE address = '') AS blanks, count(DISTINCT address) AS distinct_values FROM s_norm
UNION ALL
SELECT 'social' AS source, 'categories' AS "column", count(*) AS rows, count(*) - count(categories) AS nulls,
       count(*) FILTER (WHERE categories = '') AS blanks, count(DISTINCT categories) AS distinct_values FROM s_norm
UNION ALL
SELECT 'social' AS source, 'city' AS "column", count(*) AS rows, count(*) - count(city) AS nulls,
       count(*) FILTER (WHERE city = '') AS blanks, count(DISTINCT city) AS distinct_values FROM s_norm
UNION ALL
SELECT 'social' AS source, 'country_code' AS "column", count(*) AS rows, count(*) - count(country_code) AS nulls,
       count(*) FILTER (WHERE country_code = '') AS blanks, count(DISTINCT country_code) AS distinct_values FROM s_norm
UNION ALL
SELECT 'social' AS source, 'country_name' AS "column", count(*) AS rows, count(*) - count(country_name) AS nulls,
       count(*) FILTER (WHERE country_name = '') AS blanks, count(DISTINCT country_name) AS distinct_values FROM s_norm
UNION ALL
SELECT 'social' AS source, 'description' AS "column", count(*) AS rows, count(*) - count(description) AS nulls,
       count(*) FILTER (WHERE description = '') AS blanks, count(DISTINCT description) AS distinct_values FROM s_norm
UNION ALL
SELECT 'social' AS source, 'email' AS "column", count(*) AS rows, count(*) - count(email) AS nulls,
       count(*) FILTER (WHERE email = '') AS blanks, count(DISTINCT email) AS distinct_values FROM s_norm
UNION ALL
SELECT 'social' AS source, 'link' AS "column", count(*) AS rows, count(*) - count(link) AS nulls,
       count(*) FILTER (WHERE link = '') AS blanks, count(DISTINCT link) AS distinct_values FROM s_norm
UNION ALL
SELECT 'social' AS source, 'name' AS "column", count(*) AS rows, count(*) - count(name) AS nulls,
       count(*) FILTER (WHERE name = '') AS blanks, count(DISTINCT name) AS distinct_values FROM s_norm
UNION ALL
SELECT 'social' AS source, 'page_type' AS "column", count(*) AS rows, count(*) - count(page_type) AS nulls,
       count(*) FILTER (WHERE page_type = '') AS blanks, count(DISTINCT page_type) AS distinct_values FROM s_norm
UNION ALL
SELECT 'social' AS source, 'phone' AS "column", count(*) AS rows, count(*) - count(phone) AS nulls,
       count(*) FILTER (WHERE phone = '') AS blanks, count(DISTINCT phone) AS distinct_values FROM s_norm
UNION ALL
SELECT 'social' AS source, 'phone_country_code' AS "column", count(*) AS rows, count(*) - count(phone_country_code) AS nulls,
       count(*) FILTER (WHERE phone_country_code = '') AS blanks, count(DISTINCT phone_country_code) AS distinct_values FROM s_norm
UNION ALL
SELECT 'social' AS source, 'region_code' AS "column", count(*) AS rows, count(*) - count(region_code) AS nulls,
       count(*) FILTER (WHERE region_code = '') AS blanks, count(DISTINCT region_code) AS distinct_values FROM s_norm
UNION ALL
SELECT 'social' AS source, 'region_name' AS "column", count(*) AS rows, count(*) - count(region_name) AS nulls,
       count(*) FILTER (WHERE region_name = '') AS blanks, count(DISTINCT region_name) AS distinct_values FROM s_norm
UNION ALL
SELECT 'social' AS source, 'zip_code' AS "column", count(*) AS rows, count(*) - count(zip_code) AS nulls,
       count(*) FILTER (WHERE zip_code = '') AS blanks, count(DISTINCT zip_code) AS distinct_values FROM s_norm
UNION ALL
SELECT 'website' AS source, 'root_domain' AS "column", count(*) AS rows, count(*) - count(root_domain) AS nulls,
       count(*) FILTER (WHERE root_domain = '') AS blanks, count(DISTINCT root_domain) AS distinct_values FROM w_norm
UNION ALL
SELECT 'website' AS source, 'domain_suffix' AS "column", count(*) AS rows, count(*) - count(domain_suffix) AS nulls,
       count(*) FILTER (WHERE domain_suffix = '') AS blanks, count(DISTINCT domain_suffix) AS distinct_values FROM w_norm
UNION ALL
SELECT 'website' AS source, 'language' AS "column", count(*) AS rows, count(*) - count(language) AS nulls,
       count(*) FILTER (WHERE language = '') AS blanks, count(DISTINCT language) AS distinct_values FROM w_norm
UNION ALL
SELECT 'website' AS source, 'legal_name' AS "column", count(*) AS rows, count(*) - count(legal_name) AS nulls,
       count(*) FILTER (WHERE legal_name = '') AS blanks, count(DISTINCT legal_name) AS distinct_values FROM w_norm
UNION ALL
SELECT 'website' AS source, 'main_city' AS "column", count(*) AS rows, count(*) - count(main_city) AS nulls,
       count(*) FILTER (WHERE main_city = '') AS blanks, count(DISTINCT main_city) AS distinct_values FROM w_norm
UNION ALL
SELECT 'website' AS source, 'main_country' AS "column", count(*) AS rows, count(*) - count(main_country) AS nulls,
       count(*) FILTER (WHERE main_country = '') AS blanks, count(DISTINCT main_country) AS distinct_values FROM w_norm
UNION ALL
SELECT 'website' AS source, 'main_region' AS "column", count(*) AS rows, count(*) - count(main_region) AS nulls,
       count(*) FILTER (WHERE main_region = '') AS blanks, count(DISTINCT main_region) AS distinct_values FROM w_norm
UNION ALL
SELECT 'website' AS source, 'phone' AS "column", count(*) AS rows, count(*) - count(phone) AS nulls,
       count(*) FILTER (WHERE phone = '') AS blanks, count(DISTINCT phone) AS distinct_values FROM w_norm
UNION ALL
SELECT 'website' AS source, 'site_name' AS "column", count(*) AS rows, count(*) - count(site_name) AS nulls,
       count(*) FILTER (WHERE site_name = '') AS blanks, count(DISTINCT site_name) AS distinct_values FROM w_norm
UNION ALL
SELECT 'website' AS source, 'tld' AS "column", count(*) AS rows, count(*) - count(tld) AS nulls,
       count(*) FILTER (WHERE tld = '') AS blanks, count(DISTINCT tld) AS distinct_values FROM w_norm
UNION ALL
SELECT 'website' AS source, 's_category' AS "column", count(*) AS rows, count(*) - count(s_category) AS nulls,
       count(*) FILTER (WHERE s_category = '') AS blanks, count(DISTINCT s_category) AS distinct_values FROM w_norm
