WITH waits AS (
    SELECT request_id, payer_licence, r.channel,
           min(epoch_us(answered_on) - epoch_us(created_on)) // 1000000 AS wait
    FROM requests r
    LEFT JOIN authorizations a
        ON a.channel = r.channel AND a.auth_ref = r.auth_ref AND answered_on >= created_on
    WHERE created_on IS NOT NULL GROUP BY ALL
)
SELECT payer_licence, channel, count(*) AS request_count, count(wait) AS answered_count,
       list(wait ORDER BY wait NULLS LAST)[(50 * count(wait) + 99) // 100] AS median_seconds,
       list(wait ORDER BY wait NULLS LAST)[(90 * count(wait) + 99) // 100] AS p90_seconds,
       list(wait ORDER BY wait NULLS LAST)[(99 * count(wait) + 99) // 100] AS p99_seconds
FROM waits GROUP BY payer_licence, channel
