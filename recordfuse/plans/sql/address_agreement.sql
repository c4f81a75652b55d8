SELECT count(*) AS pairs
FROM s_clean s JOIN d_clean d ON s.domain = d.domain
WHERE s.address IS NOT NULL AND (s.address = d.address OR s.address = d.raw_address)
