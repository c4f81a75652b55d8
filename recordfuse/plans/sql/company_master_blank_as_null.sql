,
d_norm_b AS (
    SELECT nullif(lower(replace(trim(address, ' '), 'İ', 'i' || chr(775))), '') AS address, nullif(lower(replace(trim(category, ' '), 'İ', 'i' || chr(775))), '') AS category,
           nullif(lower(replace(trim(city, ' '), 'İ', 'i' || chr(775))), '') AS city, nullif(lower(replace(trim(country_code, ' '), 'İ', 'i' || chr(775))), '') AS country_code,
           nullif(lower(replace(trim(country_name, ' '), 'İ', 'i' || chr(775))), '') AS country_name, nullif(trim(name, ' '), '') AS name,
           nullif(trim(phone, ' '), '') AS phone, nullif(trim(phone_country_code, ' '), '') AS phone_country_code,
           nullif(lower(replace(trim(raw_address, ' '), 'İ', 'i' || chr(775))), '') AS raw_address, nullif(trim(raw_phone, ' '), '') AS raw_phone,
           nullif(lower(replace(trim(region_code, ' '), 'İ', 'i' || chr(775))), '') AS region_code, nullif(lower(replace(trim(region_name, ' '), 'İ', 'i' || chr(775))), '') AS region_name,
           nullif(trim(text, ' '), '') AS text, nullif(lower(replace(trim(zip_code, ' '), 'İ', 'i' || chr(775))), '') AS zip_code,
           nullif(lower(replace(trim(domain, ' '), 'İ', 'i' || chr(775))), '') AS domain
    FROM directory_listings
),
s_norm_b AS (
    SELECT nullif(lower(replace(trim(domain, ' '), 'İ', 'i' || chr(775))), '') AS domain, nullif(lower(replace(trim(address, ' '), 'İ', 'i' || chr(775))), '') AS address,
           nullif(lower(replace(trim(categories, ' '), 'İ', 'i' || chr(775))), '') AS categories, nullif(lower(replace(trim(city, ' '), 'İ', 'i' || chr(775))), '') AS city,
           nullif(lower(replace(trim(country_code, ' '), 'İ', 'i' || chr(775))), '') AS country_code, nullif(lower(replace(trim(country_name, ' '), 'İ', 'i' || chr(775))), '') AS country_name,
           nullif(trim(description, ' '), '') AS description, nullif(lower(replace(trim(email, ' '), 'İ', 'i' || chr(775))), '') AS email,
           nullif(lower(replace(trim(link, ' '), 'İ', 'i' || chr(775))), '') AS link, nullif(trim(name, ' '), '') AS name, nullif(lower(replace(trim(page_type, ' '), 'İ', 'i' || chr(775))), '') AS page_type,
           nullif(trim(phone, ' '), '') AS phone, nullif(trim(phone_country_code, ' '), '') AS phone_country_code,
           nullif(lower(replace(trim(region_code, ' '), 'İ', 'i' || chr(775))), '') AS region_code, nullif(lower(replace(trim(region_name, ' '), 'İ', 'i' || chr(775))), '') AS region_name,
           nullif(lower(replace(trim(zip_code, ' '), 'İ', 'i' || chr(775))), '') AS zip_code
    FROM social_pages
),
w_norm_b AS (
    SELECT nullif(lower(replace(trim(root_domain, ' '), 'İ', 'i' || chr(775))), '') AS root_domain, nullif(lower(replace(trim(domain_suffix, ' '), 'İ', 'i' || chr(775))), '') AS domain_suffix,
           nullif(lower(replace(trim(language, ' '), 'İ', 'i' || chr(775))), '') AS language, nullif(trim(legal_name, ' '), '') AS legal_name,
           nullif(lower(replace(trim(main_city, ' '), 'İ', 'i' || chr(775))), '') AS main_city, nullif(lower(replace(trim(main_country, ' '), 'İ', 'i' || chr(775))), '') AS main_country,
           nullif(lower(replace(trim(main_region, ' '), 'İ', 'i' || chr(775))), '') AS main_region, nullif(trim(phone, ' '), '') AS phone,
           nullif(trim(site_name, ' '), '') AS site_name, nullif(lower(replace(trim(tld, ' '), 'İ', 'i' || chr(775))), '') AS tld,
           nullif(lower(replace(trim(s_category, ' '), 'İ', 'i' || chr(775))), '') AS s_category
    FROM website_profiles
),
d_counts_b AS (
    SELECT domain, count(*) AS number FROM d_norm_b WHERE domain IS NOT NULL GROUP BY domain
),
d_counted_b AS (
    SELECT d_norm_b.*, d_counts_b.number FROM d_norm_b JOIN d_counts_b ON d_norm_b.domain = d_counts_b.domain
),
d_clean_b AS (
    SELECT address, category, city, country_code, country_name, name, phone, phone_country_code,
           raw_address, raw_phone, region_code, region_name, text, zip_code, domain
    FROM d_counted_b
    WHERE NOT (number > 1 AND name IS NULL) AND contains(domain, '.')
),
s_clean_b AS (SELECT * FROM s_norm_b WHERE contains(domain, '.')),
w_clean_b AS (SELECT * FROM w_norm_b WHERE root_domain IS NOT NULL AND contains(root_domain, '.')),
ds_links_b AS (
    SELECT d.address AS d_address, d.category AS d_category, d.city AS d_city,
           d.country_code AS d_country_code, d.country_name AS d_country_name, d.name AS d_name,
           d.phone AS d_phone, d.phone_country_code AS d_phone_country_code,
           d.raw_address AS d_raw_address, d.raw_phone AS d_raw_phone, d.region_code AS d_region_code,
           d.region_name AS d_region_name, d.text AS d_text, d.zip_code AS d_zip_code, d.domain AS d_domain,
           s.domain AS s_domain, s.address AS s_address, s.categories AS s_categories, s.city AS s_city,
           s.country_code AS s_country_code, s.country_name AS s_country_name,
           s.description AS s_description, s.email AS s_email, s.link AS s_link, s.name AS s_name,
           s.page_type AS s_page_type, s.phone AS s_phone, s.phone_country_code AS s_phone_country_code,
           s.region_code AS s_region_code, s.region_name AS s_region_name, s.zip_code AS s_zip_code
    FROM d_clean_b d FULL OUTER JOIN s_clean_b s
      ON d.domain = s.domain
     AND (d.name = s.name OR d.name IS NULL OR s.name IS NULL)
     AND (d.zip_code = s.zip_code OR d.zip_code IS NULL OR s.zip_code IS NULL)
     AND (d.address = s.address OR d.address IS NULL OR s.address IS NULL)
     AND (d.phone = s.phone OR d.phone IS NULL OR s.phone IS NULL)
     AND (d.city = s.city OR d.city IS NULL OR s.city IS NULL)
     AND (d.country_name = s.country_name OR d.country_name IS NULL OR s.country_name IS NULL
          OR d.country_code = s.country_code OR d.country_code IS NULL OR s.country_code IS NULL)
     AND (d.region_name = s.region_name OR d.region_name IS NULL OR s.region_name IS NULL
          OR d.region_code = s.region_code OR d.region_code IS NULL OR s.region_code IS NULL)
),
links_b AS (
    SELECT l.*,
           w.root_domain AS w_root_domain, w.domain_suffix AS w_domain_suffix, w.language AS w_language,
           w.legal_name AS w_legal_name, w.main_city AS w_main_city, w.main_country AS w_main_country,
           w.main_region AS w_main_region, w.phone AS w_phone, w.site_name AS w_site_name,
           w.tld AS w_tld, w.s_category AS w_s_category
    FROM ds_links_b l FULL OUTER JOIN w_clean_b w
      ON l.d_domain = w.root_domain
     AND (l.d_city = w.main_city OR l.d_city IS NULL OR w.main_city IS NULL)
     AND (l.d_phone = w.phone OR l.d_phone IS NULL OR w.phone IS NULL)
     AND (l.d_country_name = w.main_country OR l.d_country_name IS NULL OR w.main_country IS NULL)
     AND (l.d_region_name = w.main_region OR l.d_region_name IS NULL OR w.main_region IS NULL)
     AND (l.d_name = w.site_name OR l.d_name IS NULL OR w.site_name IS NULL
          OR l.d_name = w.legal_name OR w.legal_name IS NULL)
),
split_links_b AS (
    SELECT *, CASE WHEN s_categories IS NULL THEN NULL ELSE string_split(s_categories, '|') END AS s_list
    FROM links_b
),
with_d_category_b AS (
    SELECT *, CASE WHEN s_list IS NULL THEN NULL
                   WHEN d_category IS NULL OR list_contains(s_list, d_category) THEN s_list
                   ELSE list_append(s_list, d_category) END AS list1
    FROM split_links_b
),
master_b AS (
    SELECT s_phone_country_code AS phone_country_code,
           coalesce(s_description, d_text) AS description,
           coalesce(d_zip_code, s_zip_code) AS zip_code,
           coalesce(d_region_code, s_region_code) AS region_code,
           coalesce(d_region_name, w_main_region, s_region_name) AS region_name,
           coalesce(d_city, w_main_city, s_city) AS city,
           coalesce(d_country_code, s_country_code) AS country_code,
           coalesce(d_country_name, w_main_country, s_country_name) AS country_name,
           coalesce(d_address, s_address, d_raw_address) AS address,
           coalesce(d_domain, w_root_domain, s_domain) AS domain,
           coalesce(d_phone, w_phone, s_phone, d_raw_phone) AS phone,
           coalesce(d_name, w_site_name, s_name, w_legal_name) AS name,
           CASE WHEN list1 IS NULL THEN NULL
                WHEN w_s_category IS NULL OR list_contains(list1, w_s_category) THEN list1
                ELSE list_append(list1, w_s_category) END AS categories
    FROM with_d_category_b
    WHERE coalesce(d_domain, w_root_domain, s_domain) IS NOT NULL
)
SELECT * FROM master_b
