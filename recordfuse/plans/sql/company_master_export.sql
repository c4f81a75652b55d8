SELECT phone_country_code, description, zip_code, region_code, region_name, city, country_code,
       country_name, address, domain, phone, name,
       CASE WHEN categories IS NULL THEN NULL ELSE '[' || array_to_string(categories, ', ') || ']' END AS categories_array
FROM master
