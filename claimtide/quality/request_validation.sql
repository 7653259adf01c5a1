WITH checked AS (
    SELECT request_id, [reason FOR reason IN [
        if(created_on IS NULL, 'no_created_on', NULL),
        if(replace(coalesce(auth_ref, ''), ' ', '') = '', 'no_auth_ref', NULL),
        if(provider_licence IN (SELECT provider_licence FROM providers), NULL, 'unknown_provider'),
        if(clinician_licence IN (SELECT clinician_licence FROM clinicians),
           NULL, 'unknown_clinician'),
        if(payer_licence IN (SELECT code FROM lookups WHERE kind = 'payer'), NULL, 'unknown_payer'),
        if(request_id IN (SELECT request_id FROM request_activities), NULL, 'no_activity'),
        if(request_id IN (SELECT request_id FROM request_activities
                          WHERE requested_amt IS NULL OR requested_amt < 0), 'bad_amount', NULL),
        if(request_id IN (SELECT request_id FROM request_activities GROUP BY request_id
                          HAVING count(activity_reference) > count(DISTINCT activity_reference)),
           'repeated_reference', NULL),
        if(request_id IN (SELECT request_id FROM request_diagnoses
                          WHERE diagnosis_type = 'Principal' AND diagnosis_code IS NOT NULL),
           NULL, 'no_principal_diagnosis')
    ] IF reason IS NOT NULL] AS reasons
    FROM requests
)
SELECT request_id, len(reasons) = 0 AS is_valid, reasons FROM checked
