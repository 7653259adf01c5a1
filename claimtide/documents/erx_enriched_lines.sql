WITH current_clinicians AS (
    ${claimtide.domain.current_clinicians}
), licensed_clinicians AS (
    SELECT * FROM current_clinicians
    QUALIFY clinician_key = min(clinician_key) OVER (PARTITION BY clinician_licence)
), licensed_providers AS (
    SELECT * FROM providers
    QUALIFY provider_key = min(provider_key) OVER (PARTITION BY provider_licence)
), coded_drugs AS (
    SELECT * FROM drugs QUALIFY drug_key = min(drug_key) OVER (PARTITION BY drug_code)
), coded_lookups AS (
    SELECT * FROM lookups QUALIFY lookup_key = min(lookup_key) OVER (PARTITION BY kind, code)
)
SELECT activity_id, auth_activity_id, request_id,
       strftime(transaction_date, '%Y/%m/%d %H:%M:%S') AS transaction_date,
       x.activity_code, denial_code, quantity::DOUBLE AS quantity,
       payment_amt::DOUBLE AS payment_amt, clinician_name, provider_name, trade_name,
       y.lookup_name AS payer_name, n.lookup_name AS denial_reason
FROM requests
JOIN request_activities x USING (request_id)
JOIN authorizations USING (channel, auth_ref)
JOIN authorization_activities USING (auth_key, activity_reference)
LEFT JOIN licensed_clinicians USING (clinician_licence)
LEFT JOIN licensed_providers USING (provider_licence)
LEFT JOIN coded_drugs ON drug_code = x.activity_code
LEFT JOIN coded_lookups y ON y.kind = 'payer' AND y.code = payer_licence
LEFT JOIN coded_lookups n ON n.kind = 'denial_reason' AND n.code = denial_code
WHERE channel = 'eRx'
