SELECT w.source, w."column", EXISTS (
           SELECT 1 FROM information_schema.columns ic
           WHERE ic.table_name = w.tbl AND ic.column_name = w."column"
       ) AS present
FROM (VALUES
    ('directory', 'address', 'directory_listings'),
    ('directory', 'category', 'directory_listings'),
    ('directory', 'city', 'directory_listings'),
    ('directory', 'country_code', 'directory_listings'),
    ('directory', 'country_name', 'directory_listings'),
    ('directory', 'name', 'directory_listings'),
    ('directory', 'phone', 'directory_listings'),
    ('directory', 'phone_country_code', 'directory_listings'),
    ('directory', 'raw_address', 'directory_listings'),
    ('directory', 'raw_phone', 'directory_listings'),
    ('directory', 'region_code', 'directory_listings'),
    ('directory', 'region_name', 'directory_listings'),
    ('directory', 'text', 'directory_listings'),
    ('directory', 'zip_code', 'directory_listings'),
    ('directory', 'domain', 'directory_listings'),
    ('social', 'domain', 'social_pages'),
    ('social', 'address', 'social_pages'),
    ('social', 'categories', 'social_pages'),
    ('social', 'city', 'social_pages'),
    ('social', 'country_code', 'social_pages'),
    ('social', 'country_name', 'social_pages'),
    ('social', 'description', 'social_pages'),
    ('social', 'email', 'social_pages'),
    ('social', 'link', 'social_pages'),
    ('social', 'name', 'social_pages'),
    ('social', 'page_type', 'social_pages'),
    ('social', 'phone', 'social_pages'),
    ('social', 'phone_country_code', 'social_pages'),
    ('social', 'region_code', 'social_pages'),
    ('social', 'region_name', 'social_pages'),
    ('social', 'zip_code', 'social_pages'),
    ('website', 'root_domain', 'website_profiles'),
    ('website', 'domain_suffix', 'website_profiles'),
    ('website', 'language', 'website_profiles'),
    ('website', 'legal_name', 'website_profiles'),
    ('website', 'main_city', 'website_profiles'),
    ('website', 'main_country', 'website_profiles'),
    ('website', 'main_region', 'website_profiles'),
    ('website', 'phone', 'website_profiles'),
    ('website', 'site_name', 'website_profiles'),
    ('website', 'tld', 'website_profiles'),
    ('website', 's_category', 'website_profiles')
) AS w(source, "column", tbl)
