WITH payments AS (
    SELECT auth_key, sum(payment_amt) AS paid FROM authorization_activities GROUP BY auth_key
), revised AS (
    SELECT channel, auth_ref, count(*) AS answer_count,
           first(coalesce(paid, 0) ORDER BY answered_on, auth_key) AS first_payment,
           last(coalesce(paid, 0) ORDER BY answered_on, auth_key) AS last_payment
    FROM authorizations LEFT JOIN payments USING (auth_key)
    WHERE auth_ref IS NOT NULL AND answered_on IS NOT NULL
    GROUP BY channel, auth_ref HAVING count(*) >= 2
)
SELECT channel, auth_ref, answer_count,
       (SELECT count(*) FROM requests r
        WHERE r.channel = v.channel AND r.auth_ref = v.auth_ref) AS request_count,
       first_payment, last_payment,
       CASE WHEN first_payment <= 0 AND last_payment > 0 THEN 'overturned'
            WHEN first_payment > 0 AND last_payment <= 0 THEN 'revoked'
            WHEN last_payment > first_payment THEN 'raised'
            WHEN last_payment < first_payment THEN 'lowered' ELSE 'unchanged' END AS outcome
FROM revised v
