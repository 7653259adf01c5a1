WITH best_lines AS (
    ${claimtide.reports.source_priority_union}
), current_clinicians AS (
    ${claimtide.domain.current_clinicians}
), licensed_clinicians AS (
    SELECT * FROM current_clinicians
    QUALIFY clinician_key = min(clinician_key) OVER (PARTITION BY clinician_licence)
), counts AS (
    SELECT drug_code, clinician_licence, count(*) AS line_count
    FROM best_lines WHERE drug_code IS NOT NULL AND clinician_licence IS NOT NULL GROUP BY ALL
)
SELECT drug_code,
       row_number() OVER (
           PARTITION BY drug_code ORDER BY line_count DESC, clinician_licence)::INT AS place,
       clinician_licence, clinician_name, line_count,
       line_count / sum(line_count) OVER (PARTITION BY drug_code) AS drug_share
FROM counts LEFT JOIN licensed_clinicians USING (clinician_licence)
QUALIFY place <= 10
