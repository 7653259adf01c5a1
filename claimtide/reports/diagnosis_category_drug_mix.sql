WITH principal_ranges AS (
    SELECT DISTINCT request_id, lookup_key AS range_key, lookup_name AS range_name, related_codes
    FROM request_diagnoses
    JOIN lookups ON kind = 'diagnosis_range' AND diagnosis_code BETWEEN code AND code_end
    WHERE diagnosis_type = 'Principal'
), items AS (
    SELECT DISTINCT request_id, activity_code AS drug_code
    FROM request_activities WHERE activity_type = 'Drug' AND activity_code IS NOT NULL
), counts AS (
    SELECT range_key, range_name, drug_code, count(*) AS request_count
    FROM principal_ranges JOIN items USING (request_id) GROUP BY ALL
)
SELECT range_key,
       row_number() OVER (
           PARTITION BY range_key ORDER BY request_count DESC, drug_code)::INT AS place,
       range_name, drug_code, request_count, request_count / n AS request_share
FROM counts
JOIN (SELECT range_key, count(*) AS n FROM principal_ranges GROUP BY range_key) USING (range_key)
QUALIFY place <= 5
