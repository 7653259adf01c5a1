WITH in_use AS (
    SELECT diagnosis_code, count(DISTINCT request_id) AS request_count
    FROM request_diagnoses WHERE diagnosis_code IS NOT NULL GROUP BY diagnosis_code
)
SELECT diagnosis_code, if(count(lookup_key) = 0, 'uncovered', 'overlapping') AS finding,
       list_sort(list_distinct(list(lookup_key))) AS range_keys, request_count,
       (diagnosis_code IN (SELECT code FROM lookups WHERE kind = 'diagnosis')) IS TRUE AS is_listed
FROM in_use
LEFT JOIN (FROM lookups WHERE kind = 'diagnosis_range') ON diagnosis_code BETWEEN code AND code_end
GROUP BY diagnosis_code, request_count HAVING count(lookup_key) <> 1
