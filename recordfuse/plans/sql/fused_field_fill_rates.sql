SELECT "column", rows, filled, CASE WHEN rows > 0 THEN filled / rows END::DOUBLE AS fill_rate FROM (
SELECT 'phone_country_code' AS "column", count(*) AS rows, count(phone_country_code) AS filled FROM master
UNION ALL
SELECT 'description' AS "column", count(*) AS rows, count(description) AS filled FROM master
UNION ALL
SELECT 'zip_code' AS "column", count(*) AS rows, count(zip_code) AS filled FROM master
UNION ALL
SELECT 'region_code' AS "column", count(*) AS rows, count(region_code) AS filled FROM master
UNION ALL
SELECT 'region_name' AS "column", count(*) AS rows, count(region_name) AS filled FROM master
UNION ALL
SELECT 'city' AS "column", count(*) AS rows, count(city) AS filled FROM master
UNION ALL
SELECT 'country_code' AS "column", count(*) AS rows, count(country_code) AS filled FROM master
UNION ALL
SELECT 'country_name' AS "column", count(*) AS rows, count(country_name) AS filled FROM master
UNION ALL
SELECT 'address' AS "column", count(*) AS rows, count(address) AS filled FROM master
UNION ALL
SELECT 'domain' AS "column", count(*) AS rows, count(domain) AS filled FROM master
UNION ALL
SELECT 'phone' AS "column", count(*) AS rows, count(phone) AS filled FROM master
UNION ALL
SELECT 'name' AS "column", count(*) AS rows, count(name) AS filled FROM master
UNION ALL
SELECT 'categories' AS "column", count(*) AS rows, count(categories) AS filled FROM master
) AS t
