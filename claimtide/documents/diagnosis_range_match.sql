SELECT request_id, diagnosis_code, diagnosis_type, lookup_key AS range_key,
       lookup_name AS range_name, code AS range_start, code_end AS range_end
FROM request_diagnoses
JOIN lookups ON kind = 'diagnosis_range' AND diagnosis_code BETWEEN code AND code_end
