, forms AS (
    SELECT domain, CASE WHEN f = '' THEN domain ELSE f END AS form
    FROM (SELECT domain, regexp_replace(regexp_replace(regexp_replace(regexp_replace(domain, '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '(?s)[/?#].*', ''), ':[0-9]*$', ''), '^www\.', '') AS f
          FROM (SELECT domain FROM d_clean UNION SELECT domain FROM s_clean UNION SELECT root_domain FROM w_clean))
),
d AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM d_clean JOIN forms USING (domain)),
s AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM s_clean JOIN forms USING (domain)),
w AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM w_clean JOIN forms ON root_domain = forms.domain),
rule AS (SELECT unnest(['now', 'then']) AS rule),
ds AS MATERIALIZED (
    SELECT rule, d.id AS d_id, s.id AS s_id
    FROM d JOIN s ON d.form = s.form
     AND coalesce(d.name = s.name, true) AND coalesce(d.zip_code = s.zip_code, true) AND coalesce(d.address = s.address, true)
     AND coalesce(d.phone = s.phone, true) AND coalesce(d.city = s.city, true)
     AND (coalesce(d.country_name = s.country_name, true) OR coalesce(d.country_code = s.country_code, true))
     AND (coalesce(d.region_name = s.region_name, true) OR coalesce(d.region_code = s.region_code, true))
    JOIN rule ON rule = 'then' OR d.domain = s.domain
),
dw AS MATERIALIZED (
    SELECT rule, d.id AS d_id, w.id AS w_id
    FROM d JOIN w ON d.form = w.form
     AND coalesce(d.city = w.main_city, true) AND coalesce(d.phone = w.phone, true)
     AND coalesce(d.country_name = w.main_country, true) AND coalesce(d.region_name = w.main_region, true)
     AND (coalesce(d.name = w.site_name, true) OR coalesce(d.name = w.legal_name, true))
    JOIN rule ON rule = 'then' OR d.domain = w.root_domain
),
linked AS (
    SELECT r.rule, form, d.id AS d_id, s_id, w_id
    FROM d CROSS JOIN rule r LEFT JOIN ds ON ds.rule = r.rule AND ds.d_id = d.id LEFT JOIN dw ON dw.rule = r.rule AND dw.d_id = d.id
    UNION ALL SELECT r.rule, form, NULL, s.id, NULL FROM s CROSS JOIN rule r ANTI JOIN ds ON ds.rule = r.rule AND ds.s_id = s.id
    UNION ALL SELECT r.rule, form, NULL, NULL, w.id FROM w CROSS JOIN rule r ANTI JOIN dw ON dw.rule = r.rule AND dw.w_id = w.id
),
rows_by_rule AS (SELECT form, bool_or(rule = 'now') AS is_now, bool_or(rule = 'then') AS is_then FROM linked GROUP BY form, d_id, s_id, w_id)
SELECT form AS domain, (SELECT count(*) FROM forms WHERE forms.form = r.form) AS spellings,
       count(*) FILTER (is_now) AS linked_rows, count(*) FILTER (NOT is_now) AS gained, count(*) FILTER (NOT is_then) AS lost
FROM rows_by_rule r GROUP BY form
