WITH payments AS (
    SELECT auth_key, sum(payment_amt) AS paid FROM authorization_activities GROUP BY auth_key
), last_requests AS (
    SELECT * FROM requests QUALIFY request_id = max(request_id) OVER (PARTITION BY channel, auth_ref)
), last_answers AS (
    SELECT channel, auth_ref, max(auth_key) AS auth_key FROM authorizations GROUP BY ALL
), running AS (
    SELECT policy_key, member_id, year(created_on)::INT AS usage_year, annual_limit,
           request_id, created_on, coalesce(paid, 0) AS amount,
           sum(coalesce(paid, 0)) OVER (
               PARTITION BY policy_key, member_id, year(created_on)
               ORDER BY created_on, request_id) AS so_far
    FROM last_requests
    JOIN last_answers USING (channel, auth_ref)
    JOIN policies USING (policy_key)
    LEFT JOIN payments USING (auth_key)
    WHERE member_id IS NOT NULL AND created_on IS NOT NULL
)
SELECT policy_key, member_id, usage_year, sum(amount) AS paid_total, annual_limit,
       first(request_id ORDER BY created_on, request_id) FILTER (so_far > annual_limit)
           AS exceeded_by_request
FROM running GROUP BY ALL
