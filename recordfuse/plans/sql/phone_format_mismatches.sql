SELECT d.domain AS domain, d.name AS name, d.phone AS d_phone, s.phone AS s_phone
FROM d_clean d JOIN s_clean s ON d.domain = s.domain AND d.name = s.name
WHERE d.phone IS NOT NULL AND s.phone IS NOT NULL AND d.phone <> s.phone
  AND regexp_replace(d.phone, '[^0-9]', '', 'g') = regexp_replace(s.phone, '[^0-9]', '', 'g')
