SELECT activity_id, auth_key, auth_activity_id, request_id, activity_code, requested_amt,
       net_amt, payment_amt, patient_share, line_denial_code,
       if(payment_amt > 0, 'Approved', 'Rejected') AS drug_status,
       if(net_amt = payment_amt + patient_share, 'Yes', 'No') AS fully_approved,
       CASE WHEN auth_key IS NULL THEN 'unanswered'
            WHEN auth_activity_id IS NULL THEN 'undecided' ELSE 'decided' END AS stage
FROM requests
JOIN request_activities USING (request_id)
LEFT JOIN authorizations USING (channel, auth_ref)
LEFT JOIN authorization_activities USING (auth_key, activity_code, activity_reference)
WHERE channel = 'Prior'
