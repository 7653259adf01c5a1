WITH distinct_lines AS (
    SELECT DISTINCT * FROM report_lines
), monthly AS (
    SELECT provider_licence,
           list({'line_month': m, 'line_count': n, 'clinician_count': c} ORDER BY m) AS list
    FROM (SELECT provider_licence, strftime(line_date, '%Y-%m') AS m, count(*) AS n,
                 count(DISTINCT clinician_licence) AS c
          FROM distinct_lines WHERE line_date IS NOT NULL GROUP BY ALL)
    GROUP BY provider_licence
), ordered AS (
    SELECT provider_licence,
           list({'drug_code': drug_code, 'line_count': n} ORDER BY drug_code) AS list
    FROM (SELECT provider_licence, drug_code, count(*) AS n
          FROM distinct_lines WHERE drug_code IS NOT NULL GROUP BY ALL)
    GROUP BY provider_licence
)
SELECT provider_key, coalesce(provider_name, provider_licence) AS display_name,
       a.lookup_name AS area_name, c.lookup_name AS city_name,
       v.lookup_name AS province_name, n.lookup_name AS country_name,
       coalesce(monthly.list, []) AS months, coalesce(ordered.list, []) AS drugs
FROM providers
LEFT JOIN monthly USING (provider_licence)
LEFT JOIN ordered USING (provider_licence)
LEFT JOIN lookups a ON a.kind = 'area' AND a.lookup_key = area_key
LEFT JOIN lookups c ON c.kind = 'city' AND c.lookup_key = city_key
LEFT JOIN lookups v ON v.kind = 'province' AND v.lookup_key = c.parent_key
LEFT JOIN lookups n ON n.kind = 'country' AND n.lookup_key = v.parent_key
