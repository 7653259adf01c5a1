SELECT request_id,
       list_sort(list_distinct(list(if(diagnosis_type = 'Principal', diagnosis_code, NULL))))
           AS principal_codes,
       list_sort(list_distinct(list(if(diagnosis_type = 'Secondary', diagnosis_code, NULL))))
           AS secondary_codes,
       list_sort(list_distinct(list(
           if(diagnosis_type IN ('Principal', 'Secondary'), NULL, diagnosis_code)))) AS other_codes
FROM requests LEFT JOIN request_diagnoses USING (request_id)
GROUP BY request_id
