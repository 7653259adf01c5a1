WITH arrived AS (
    SELECT channel,
           epoch_us(max(created_on) OVER (
               ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           - epoch_us(created_on) AS behind_micros
    FROM requests
), needs AS (
    SELECT channel, count(*) AS n, list_sort(list(behind_micros // 1000000 + 1)) AS seconds
    FROM arrived WHERE behind_micros >= 0 GROUP BY channel
)
SELECT channel, n AS late_requests, seconds[(n + 1) // 2] AS overlap_for_half,
       seconds[(99 * n + 99) // 100] AS overlap_for_99_percent, seconds[n] AS overlap_for_all
FROM needs
