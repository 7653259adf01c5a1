WITH best_lines AS (
    ${claimtide.reports.source_priority_union}
), licensed_providers AS (
    SELECT * FROM providers
    QUALIFY provider_key = min(provider_key) OVER (PARTITION BY provider_licence)
), coded_drugs AS (
    SELECT * FROM drugs QUALIFY drug_key = min(drug_key) OVER (PARTITION BY drug_code)
), priced AS (
    SELECT l.*, a.lookup_name AS authority_name, c.lookup_name AS city_name,
           CASE a.lookup_name
               WHEN 'DHA' THEN coalesce(quantity, 1)::DOUBLE / nullif(coalesce(granular_unit, 1), 0)
               WHEN 'HAAD' THEN coalesce(quantity, 1)::DOUBLE
               ELSE quantity::DOUBLE END AS units,
           (unit_price::DECIMAL(20, 2) * CASE
               WHEN a.lookup_name IN ('DHA', 'HAAD') THEN ceil(units)::DECIMAL(14, 2)
               ELSE coalesce(quantity, 1) END)::DECIMAL(38, 4) AS line_value
    FROM best_lines l
    LEFT JOIN coded_drugs d ON d.drug_code = l.drug_code
    LEFT JOIN licensed_providers p ON p.provider_licence = l.provider_licence
    LEFT JOIN lookups a ON a.kind = 'authority' AND a.lookup_key = p.authority_key
    LEFT JOIN lookups c ON c.kind = 'city' AND c.lookup_key = p.city_key
)
SELECT CASE grouping(authority_name, city_name, provider_licence)
           WHEN 0 THEN 'provider' WHEN 1 THEN 'city' WHEN 3 THEN 'authority' ELSE 'total'
       END AS group_level,
       authority_name, city_name, provider_licence, count(*) AS line_count,
       count(DISTINCT drug_code) AS drug_count, coalesce(sum(line_value), 0) AS total_value
FROM priced
GROUP BY ROLLUP (authority_name, city_name, provider_licence)
HAVING count(*) > 0
