WITH best_lines AS (
    ${claimtide.reports.source_priority_union}
), links AS (
    SELECT kind, code, unnest(related_codes) AS related FROM lookups
), paths AS (
    SELECT d.drug_key, d.drug_code, g.code AS generic_code, g.lookup_name AS generic_name,
           a.code AS atc_code, a.lookup_name AS atc_name
    FROM (SELECT drug_key, drug_code, unnest(scientific_codes) AS scientific FROM drugs) d
    JOIN links s ON s.kind = 'scientific' AND s.code = d.scientific
    JOIN lookups g ON g.kind = 'generic' AND g.code = s.related
    LEFT JOIN links ga ON ga.kind = 'generic' AND ga.code = g.code
    LEFT JOIN lookups a ON a.kind = 'atc' AND a.code = ga.related
), reached AS (
    SELECT drug_code, generic_code, max(generic_name) AS generic_name, max(atc_code) AS atc_code
    FROM paths GROUP BY ALL
)
SELECT generic_code, year(line_date) || '-Q' || quarter(line_date) AS line_quarter,
       generic_name, atc_code, count(*) AS line_count, count(DISTINCT drug_code) AS drug_count,
       count(DISTINCT provider_licence) AS provider_count
FROM best_lines JOIN reached USING (drug_code)
GROUP BY ALL
