WITH current_clinicians AS (
    ${claimtide.domain.current_clinicians}
), licensed_clinicians AS (
    SELECT * FROM current_clinicians
    QUALIFY clinician_key = min(clinician_key) OVER (PARTITION BY clinician_licence)
), principal_ranges AS (
    SELECT DISTINCT request_id, lookup_key AS range_key, lookup_name AS range_name, related_codes
    FROM request_diagnoses
    JOIN lookups ON kind = 'diagnosis_range' AND diagnosis_code BETWEEN code AND code_end
    WHERE diagnosis_type = 'Principal'
), checked AS (
    SELECT request_id, clinician_key, s.code AS speciality_code,
           NOT bool_or(coalesce(list_contains(g.related_codes, s.code), false)) AS mismatched
    FROM requests
    JOIN licensed_clinicians USING (clinician_licence)
    JOIN principal_ranges g USING (request_id)
    JOIN lookups s ON s.kind = 'speciality' AND s.lookup_key = speciality_key
    WHERE s.code IS NOT NULL GROUP BY ALL
)
SELECT clinician_key, speciality_code, count(*) AS checked_requests,
       count(*) FILTER (mismatched) AS mismatched_requests,
       mismatched_requests / checked_requests AS mismatch_share
FROM checked GROUP BY clinician_key, speciality_code
