WITH current_clinicians AS (
    ${claimtide.domain.current_clinicians}
), holders(dimension_name, business_key, row_key) AS (
    SELECT 'provider', provider_licence, provider_key FROM providers
    UNION ALL SELECT 'clinician', clinician_licence, clinician_key FROM current_clinicians
    UNION ALL SELECT 'drug', drug_code, drug_key FROM drugs
    UNION ALL SELECT 'diagnosis', code, lookup_key FROM lookups WHERE kind = 'diagnosis'
), uses(dimension_name, business_key) AS (
    SELECT 'provider', provider_licence FROM report_lines
    UNION ALL SELECT 'clinician', clinician_licence FROM report_lines
    UNION ALL SELECT 'drug', drug_code FROM report_lines
    UNION ALL SELECT 'diagnosis', diagnosis_code FROM report_lines
)
SELECT dimension_name, business_key, list(row_key ORDER BY row_key) AS row_keys,
       (SELECT count(*) FROM uses u
        WHERE u.dimension_name = h.dimension_name AND u.business_key = h.business_key)
           AS lines_affected
FROM holders h WHERE business_key IS NOT NULL
GROUP BY dimension_name, business_key HAVING count(*) >= 2
