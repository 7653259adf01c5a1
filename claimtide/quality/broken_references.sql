WITH pointers(check_name, target, is_found) AS (
    SELECT 'request_activities.request_id', request_id::VARCHAR,
           request_id IN (SELECT request_id FROM requests) FROM request_activities
    UNION ALL
    SELECT 'request_diagnoses.request_id', request_id::VARCHAR,
           request_id IN (SELECT request_id FROM requests) FROM request_diagnoses
    UNION ALL
    SELECT 'authorization_activities.auth_key', auth_key::VARCHAR,
           auth_key IN (SELECT auth_key FROM authorizations) FROM authorization_activities
    UNION ALL
    SELECT 'requests.policy_key', policy_key::VARCHAR,
           policy_key IN (SELECT policy_key FROM policies) FROM requests
    UNION ALL
    SELECT 'requests.provider_licence', provider_licence::VARCHAR,
           provider_licence IN (SELECT provider_licence FROM providers) FROM requests
    UNION ALL
    SELECT 'requests.clinician_licence', clinician_licence::VARCHAR,
           clinician_licence IN (SELECT clinician_licence FROM clinicians) FROM requests
    UNION ALL
    SELECT 'report_lines.drug_code', drug_code::VARCHAR,
           drug_code IN (SELECT drug_code FROM drugs) FROM report_lines
    UNION ALL
    SELECT 'requests.client_key', client_key::VARCHAR,
           client_key IN (SELECT lookup_key FROM lookups WHERE kind = 'client') FROM requests
    UNION ALL
    SELECT 'requests.payer_licence', payer_licence::VARCHAR,
           payer_licence IN (SELECT code FROM lookups WHERE kind = 'payer') FROM requests
    UNION ALL
    SELECT 'authorizations.denial_code', denial_code::VARCHAR,
           denial_code IN (SELECT code FROM lookups WHERE kind = 'denial_reason') FROM authorizations
), checks(check_name) AS (
    VALUES ('request_activities.request_id'), ('request_diagnoses.request_id'),
           ('authorization_activities.auth_key'), ('requests.policy_key'),
           ('requests.provider_licence'), ('requests.clinician_licence'),
           ('report_lines.drug_code'), ('requests.client_key'), ('requests.payer_licence'),
           ('authorizations.denial_code')
)
SELECT checks.check_name, count(pointers.check_name) AS total_rows,
       total_rows - count(target) AS null_rows,
       count(target) FILTER (is_found IS NOT TRUE) AS broken_rows,
       count(DISTINCT target) FILTER (is_found IS NOT TRUE) AS broken_values
FROM checks LEFT JOIN pointers ON pointers.check_name = checks.check_name
GROUP BY checks.check_name
