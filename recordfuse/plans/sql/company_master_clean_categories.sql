,
d_norm_k AS (
    SELECT lower(replace(trim(address, ' '), 'İ', 'i' || chr(775))) AS address, lower(replace(trim(category, ' '), 'İ', 'i' || chr(775))) AS category,
           lower(replace(trim(city, ' '), 'İ', 'i' || chr(775))) AS city, lower(replace(trim(country_code, ' '), 'İ', 'i' || chr(775))) AS country_code,
           lower(replace(trim(country_name, ' '), 'İ', 'i' || chr(775))) AS country_name, trim(name, ' ') AS name,
           trim(phone, ' ') AS phone, trim(phone_country_code, ' ') AS phone_country_code,
           lower(replace(trim(raw_address, ' '), 'İ', 'i' || chr(775))) AS raw_address, trim(raw_phone, ' ') AS raw_phone,
           lower(replace(trim(region_code, ' '), 'İ', 'i' || chr(775))) AS region_code, lower(replace(trim(region_name, ' '), 'İ', 'i' || chr(775))) AS region_name,
           trim(text, ' ') AS text, lower(replace(trim(zip_code, ' '), 'İ', 'i' || chr(775))) AS zip_code,
           lower(replace(trim(domain, ' '), 'İ', 'i' || chr(775))) AS domain
    FROM directory_listings
),
s_norm_k AS (
    SELECT lower(replace(trim(domain, ' '), 'İ', 'i' || chr(775))) AS domain, lower(replace(trim(address, ' '), 'İ', 'i' || chr(775))) AS address,
           lower(replace(trim(categories, ' '), 'İ', 'i' || chr(775))) AS categories, lower(replace(trim(city, ' '), 'İ', 'i' || chr(775))) AS city,
           lower(replace(trim(country_code, ' '), 'İ', 'i' || chr(775))) AS country_code, lower(replace(trim(country_name, ' '), 'İ', 'i' || chr(775))) AS country_name,
           trim(description, ' ') AS description, lower(replace(trim(email, ' '), 'İ', 'i' || chr(775))) AS email,
           lower(replace(trim(link, ' '), 'İ', 'i' || chr(775))) AS link, trim(name, ' ') AS name, lower(replace(trim(page_type, ' '), 'İ', 'i' || chr(775))) AS page_type,
           trim(phone, ' ') AS phone, trim(phone_country_code, ' ') AS phone_country_code,
           lower(replace(trim(region_code, ' '), 'İ', 'i' || chr(775))) AS region_code, lower(replace(trim(region_name, ' '), 'İ', 'i' || chr(775))) AS region_name,
           lower(replace(trim(zip_code, ' '), 'İ', 'i' || chr(775))) AS zip_code
    FROM social_pages
),
w_norm_k AS (
    SELECT lower(replace(trim(root_domain, ' '), 'İ', 'i' || chr(775))) AS root_domain, lower(replace(trim(domain_suffix, ' '), 'İ', 'i' || chr(775))) AS domain_suffix,
           lower(replace(trim(language, ' '), 'İ', 'i' || chr(775))) AS language, trim(legal_name, ' ') AS legal_name,
           lower(replace(trim(main_city, ' '), 'İ', 'i' || chr(775))) AS main_city, lower(replace(trim(main_country, ' '), 'İ', 'i' || chr(775))) AS main_country,
           lower(replace(trim(main_region, ' '), 'İ', 'i' || chr(775))) AS main_region, trim(phone, ' ') AS phone,
           trim(site_name, ' ') AS site_name, lower(replace(trim(tld, ' '), 'İ', 'i' || chr(775))) AS tld,
           lower(replace(trim(s_category, ' '), 'İ', 'i' || chr(775))) AS s_category
    FROM website_profiles
),
d_counts_k AS (
    SELECT domain, count(*) AS number FROM d_norm_k WHERE domain IS NOT NULL GROUP BY domain
),
d_counted_k AS (
    SELECT d_norm_k.*, d_counts_k.number FROM d_norm_k JOIN d_counts_k ON d_norm_k.domain = d_counts_k.domain
),
d_clean_k AS (
    SELECT address, category, city, country_code, country_name, name, phone, phone_country_code,
           raw_address, raw_phone, region_code, region_name, text, zip_code, domain
    FROM d_counted_k
    WHERE NOT (number > 1 AND name IS NULL) AND contains(domain, '.')
),
s_clean_k AS (SELECT * FROM s_norm_k WHERE contains(domain, '.')),
w_clean_k AS (SELECT * FROM w_norm_k WHERE root_domain IS NOT NULL AND contains(root_domain, '.')),
ds_links_k AS (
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
    FROM d_clean_k d FULL OUTER JOIN s_clean_k s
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
links_k AS (
    SELECT l.*,
           w.root_domain AS w_root_domain, w.domain_suffix AS w_domain_suffix, w.language AS w_language,
           w.legal_name AS w_legal_name, w.main_city AS w_main_city, w.main_country AS w_main_country,
           w.main_region AS w_main_region, w.phone AS w_phone, w.site_name AS w_site_name,
           w.tld AS w_tld, w.s_category AS w_s_category
    FROM ds_links_k l FULL OUTER JOIN w_clean_k w
      ON l.d_domain = w.root_domain
     AND (l.d_city = w.main_city OR l.d_city IS NULL OR w.main_city IS NULL)
     AND (l.d_phone = w.phone OR l.d_phone IS NULL OR w.phone IS NULL)
     AND (l.d_country_name = w.main_country OR l.d_country_name IS NULL OR w.main_country IS NULL)
     AND (l.d_region_name = w.main_region OR l.d_region_name IS NULL OR w.main_region IS NULL)
     AND (l.d_name = w.site_name OR l.d_name IS NULL OR w.site_name IS NULL
          OR l.d_name = w.legal_name OR w.legal_name IS NULL)
),
split_links_k AS (
    SELECT *, list_filter(list_transform(coalesce(string_split(s_categories, '|'), []::VARCHAR[]), lambda x: trim(x, ' ')),
                          lambda x: x <> '') AS s_raw
    FROM links_k
),
dedup_links_k AS (
    SELECT *, list_filter(s_raw, lambda x, i: list_position(s_raw, x) = i) AS s_list FROM split_links_k
),
with_d_category_k AS (
    SELECT *, CASE WHEN trim(d_category, ' ') IS NULL OR trim(d_category, ' ') = ''
                        OR list_contains(s_list, trim(d_category, ' ')) THEN s_list
                   ELSE list_append(s_list, trim(d_category, ' ')) END AS list1
    FROM dedup_links_k
),
master_k AS (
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
           CASE WHEN trim(w_s_category, ' ') IS NULL OR trim(w_s_category, ' ') = ''
                     OR list_contains(list1, trim(w_s_category, ' ')) THEN list1
                ELSE list_append(list1, trim(w_s_category, ' ')) END AS categories
    FROM with_d_category_k
    WHERE coalesce(d_domain, w_root_domain, s_domain) IS NOT NULL
)
SELECT * FROM master_k
