SELECT tld, main_country, count(*) AS number FROM w_clean GROUP BY tld, main_country
