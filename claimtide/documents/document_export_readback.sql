SELECT request_id, activity_id, date_trunc('second', created_on) AS created_on,
       length(remarks)::INT AS remarks_length, activity_code, requested_amt::DOUBLE AS requested_amt
FROM requests LEFT JOIN request_activities USING (request_id)
