WITH items AS (
    SELECT request_id, list_sort(list(DISTINCT activity_code)) AS codes
    FROM request_activities WHERE activity_code IS NOT NULL GROUP BY request_id
)
SELECT request_id, lag(request_id) OVER alike AS previous_request_id,
       (epoch_us(created_on) - epoch_us(lag(created_on) OVER alike)) // 1000000 AS gap_seconds,
       coalesce(auth_ref = lag(auth_ref) OVER alike, false) AS same_ref
FROM requests JOIN items USING (request_id)
WHERE member_id IS NOT NULL AND provider_licence IS NOT NULL AND created_on IS NOT NULL
WINDOW alike AS (
    PARTITION BY channel, member_id, provider_licence, codes ORDER BY created_on, request_id)
QUALIFY created_on <= lag(created_on) OVER alike + INTERVAL 168 HOUR
