SELECT language, main_country, count(*) AS number FROM w_clean GROUP BY language, main_country
