WITH current_clinicians AS (
    ${claimtide.domain.current_clinicians}
), surviving AS (
    SELECT r.request_id,
           {'request_id': r.request_id,
            'transaction_date': strftime(transaction_date, '%Y/%m/%d %H:%M:%S'),
            'disposition_flag': disposition_flag, 'request_type': request_type} AS header,
           {'key': clinician_key, 'licence': c.clinician_licence, 'name': clinician_name,
            'gender': gender, 'facility': facility_licence, 'status': licence_status,
            'since': active_from, 'until': active_to, 'dept': department_key,
            'spec': speciality_key, 'created': c.created_at, 'updated': c.updated_at} AS clinician,
           {'lookup_key': y.lookup_key, 'code': y.code, 'lookup_name': y.lookup_name,
            'parent_key': y.parent_key} AS payer,
           {'key': provider_key, 'licence': p.provider_licence, 'name': provider_name,
            'facility_category': facility_category, 'authority_key': authority_key,
            'city_key': city_key, 'phone': phone, 'email': p.email,
            'created': p.created_at, 'updated': p.updated_at} AS provider,
           {'lookup_key': k.lookup_key, 'diagnosis_code': diagnosis_code,
            'lookup_name': k.lookup_name, 'code': k.code, 'code_end': k.code_end,
            'related_codes': k.related_codes, 'diagnosis_type': diagnosis_type} AS diagnosis,
           {'id': activity_id, 'drug': drug_code, 'trade_name': trade_name,
            'auth_activity_id': auth_activity_id, 'quantity': quantity::DOUBLE,
            'net': net_amt::DOUBLE, 'share': patient_share::DOUBLE, 'payment': payment_amt::DOUBLE,
            'result': auth_result, 'denial_code': denial_code, 'reason': n.lookup_name} AS activity
    FROM requests r
    JOIN request_diagnoses g ON g.request_id = r.request_id
    JOIN request_activities x ON x.request_id = r.request_id
    JOIN authorizations a ON a.channel = r.channel AND a.auth_ref = r.auth_ref
    JOIN authorization_activities d
        ON d.auth_key = a.auth_key AND d.activity_reference = x.activity_reference
    JOIN current_clinicians c ON c.clinician_licence = r.clinician_licence
    JOIN providers p ON p.provider_licence = r.provider_licence
    JOIN drugs ON drug_code = x.activity_code
    JOIN lookups y ON y.kind = 'payer' AND y.code = r.payer_licence
    JOIN lookups n ON n.kind = 'denial_reason' AND n.code = a.denial_code
    JOIN lookups k ON k.kind = 'diagnosis_range' AND diagnosis_code BETWEEN k.code AND k.code_end
    WHERE r.channel = 'eRx' AND auth_activity_id > 0
), heads AS (
    SELECT request_id, header, arg_min(clinician, clinician.key) AS clinician,
           arg_min(payer, payer.lookup_key) AS payer, arg_min(provider, provider.key) AS provider
    FROM surviving GROUP BY request_id, header
), diagnosis_sets AS (
    SELECT request_id, list(e ORDER BY e.lookup_key, e.diagnosis_code) AS diagnoses
    FROM (SELECT DISTINCT request_id, diagnosis AS e FROM surviving) GROUP BY request_id
), activity_sets AS (
    SELECT request_id, list(e ORDER BY
        e.id, e.trade_name NULLS FIRST, e.auth_activity_id, e.reason NULLS FIRST) AS activities
    FROM (SELECT DISTINCT request_id, activity AS e FROM surviving) GROUP BY request_id
)
SELECT heads.*,
       [e FOR e IN diagnoses IF e.diagnosis_type = 'Secondary'] AS secondary_diagnoses,
       [e FOR e IN diagnoses IF e.diagnosis_type = 'Principal'] AS principal_diagnoses,
       activities
FROM heads JOIN diagnosis_sets USING (request_id) JOIN activity_sets USING (request_id)
