WITH indexed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, created_on - INTERVAL 1 MICROSECOND)
              + INTERVAL 5 MINUTE AS run_at
    FROM requests
    WHERE channel = 'Prior' AND created_on > TIMESTAMP '1900-01-01 23:00:01'
      AND request_id IN (SELECT request_id FROM request_activities)
      AND request_id IN (SELECT request_id FROM request_diagnoses)
      AND client_key IN (SELECT c.lookup_key FROM lookups c JOIN lookups t
                         ON c.kind = 'client' AND t.kind = 'client_type'
                         AND t.lookup_key = c.parent_key)
), per_request AS (
    SELECT request_id, payer_licence, strftime(created_on, '%Y-%m') AS request_month,
           count(*) FILTER (answered_on <= run_at) AS seen,
           count(*) FILTER (answered_on > run_at) AS missed
    FROM indexed LEFT JOIN authorizations USING (channel, auth_ref)
    GROUP BY ALL
)
SELECT payer_licence, request_month, count(*) AS request_count,
       count(*) FILTER (missed > 0 AND seen = 0) AS shown_unanswered,
       count(*) FILTER (missed > 0 AND seen > 0) AS shown_outdated
FROM per_request GROUP BY payer_licence, request_month
