WITH items AS (
    SELECT DISTINCT request_id, activity_code AS drug_code
    FROM request_activities WHERE activity_type = 'Drug' AND activity_code IS NOT NULL
), least_support AS (
    SELECT greatest(5, count(DISTINCT request_id) / 10000) FROM items
), singles AS (
    SELECT request_id, [drug_code] AS drug_codes FROM items
), pairs AS (
    SELECT s.request_id, list_append(s.drug_codes, i.drug_code) AS drug_codes
    FROM singles s JOIN items i ON i.request_id = s.request_id AND i.drug_code > s.drug_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY s.drug_codes, i.drug_code) >= (FROM least_support)
), triples AS (
    SELECT s.request_id, list_append(s.drug_codes, i.drug_code) AS drug_codes
    FROM pairs s JOIN items i ON i.request_id = s.request_id AND i.drug_code > s.drug_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY s.drug_codes, i.drug_code) >= (FROM least_support)
), quadruples AS (
    SELECT s.request_id, list_append(s.drug_codes, i.drug_code) AS drug_codes
    FROM triples s JOIN items i ON i.request_id = s.request_id AND i.drug_code > s.drug_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY s.drug_codes, i.drug_code) >= (FROM least_support)
)
SELECT drug_codes, len(drug_codes)::INT AS set_size, count(*) AS basket_count
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY drug_codes
