WITH pending AS (
    SELECT *, (epoch_us(TIMESTAMP '2021-07-01') - epoch_us(created_on)) // 86400000000 AS age,
           (SELECT sum(requested_amt) FROM request_activities x
            WHERE x.request_id = r.request_id) AS amount
    FROM requests r
    WHERE created_on < TIMESTAMP '2021-07-01' AND NOT EXISTS (
        SELECT 1 FROM authorizations a
        WHERE a.channel = r.channel AND a.auth_ref = r.auth_ref
          AND (answered_on IS NULL OR answered_on < TIMESTAMP '2021-07-01'))
)
SELECT payer_licence, channel,
       CASE WHEN age <= 6 THEN '0-6' WHEN age <= 29 THEN '7-29'
            WHEN age <= 89 THEN '30-89' ELSE '90+' END AS age_band,
       count(*) AS pending_requests, coalesce(sum(amount), 0) AS pending_amount,
       min(created_on) AS oldest_created_on
FROM pending GROUP BY ALL
