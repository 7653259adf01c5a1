WITH best_lines AS (
    ${claimtide.reports.source_priority_union}
), coded_drugs AS (
    SELECT * FROM drugs QUALIFY drug_key = min(drug_key) OVER (PARTITION BY drug_code)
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
), counts AS (
    SELECT year(line_date) || '-Q' || quarter(line_date) AS line_quarter, atc_code, trade_name,
           count(*) AS line_count
    FROM best_lines
    JOIN coded_drugs USING (drug_code)
    JOIN (SELECT drug_key, max(atc_code) AS atc_code FROM paths GROUP BY drug_key) USING (drug_key)
    WHERE line_date IS NOT NULL AND atc_code IS NOT NULL AND trade_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, line_count / sum(line_count) OVER (PARTITION BY line_quarter, atc_code) AS class_share,
       rank() OVER (PARTITION BY line_quarter, atc_code ORDER BY line_count DESC)::INT AS brand_rank
FROM counts
