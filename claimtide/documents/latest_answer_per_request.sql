WITH payments AS (
    SELECT auth_key, sum(payment_amt) AS paid FROM authorization_activities GROUP BY auth_key
)
SELECT request_id, count(auth_key) OVER (PARTITION BY request_id) AS answer_count,
       auth_key, answered_on, auth_result, denial_code, paid AS payment_total
FROM requests LEFT JOIN authorizations USING (channel, auth_ref) LEFT JOIN payments USING (auth_key)
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY answered_on DESC NULLS LAST, auth_key DESC) = 1
