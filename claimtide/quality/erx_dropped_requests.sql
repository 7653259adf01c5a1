WITH current_clinicians AS (
    ${claimtide.domain.current_clinicians}
), pairs AS (
    SELECT request_id, x.activity_code IN (SELECT drug_code FROM drugs) AS is_drug,
           denial_code IN (SELECT code FROM lookups WHERE kind = 'denial_reason') AS has_reason
    FROM requests
    JOIN request_activities x USING (request_id)
    JOIN authorizations USING (channel, auth_ref)
    JOIN authorization_activities USING (auth_key, activity_reference)
    WHERE auth_activity_id > 0
), judged AS (
    SELECT request_id, CASE
        WHEN request_id NOT IN (SELECT request_id FROM request_diagnoses) THEN 'no_diagnosis'
        WHEN request_id NOT IN (SELECT request_id FROM request_activities) THEN 'no_activity'
        WHEN (auth_ref IN (SELECT auth_ref FROM authorizations WHERE channel = 'eRx')) IS NOT TRUE
            THEN 'no_answer'
        WHEN request_id NOT IN (SELECT request_id FROM pairs) THEN 'no_decision'
        WHEN (clinician_licence IN (SELECT clinician_licence FROM current_clinicians)) IS NOT TRUE
            THEN 'unknown_clinician'
        WHEN (payer_licence IN (SELECT code FROM lookups WHERE kind = 'payer')) IS NOT TRUE
            THEN 'unknown_payer'
        WHEN (provider_licence IN (SELECT provider_licence FROM providers)) IS NOT TRUE
            THEN 'unknown_provider'
        WHEN request_id NOT IN (SELECT request_id FROM pairs WHERE is_drug) THEN 'unknown_drug'
        WHEN request_id NOT IN (SELECT request_id FROM pairs WHERE is_drug AND has_reason)
            THEN 'no_denial_reason'
        WHEN request_id NOT IN (
            SELECT request_id FROM request_diagnoses
            JOIN lookups ON kind = 'diagnosis_range' AND diagnosis_code BETWEEN code AND code_end)
            THEN 'no_diagnosis_range'
        END AS drop_reason
    FROM requests WHERE channel = 'eRx'
)
SELECT * FROM judged WHERE drop_reason IS NOT NULL
