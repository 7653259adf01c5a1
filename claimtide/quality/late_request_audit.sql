SELECT request_id, channel, created_on,
       max(created_on) OVER (PARTITION BY channel ORDER BY request_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_at_arrival,
       epoch_us(mark_at_arrival) - epoch_us(created_on) AS behind_micros
FROM requests
QUALIFY created_on <= mark_at_arrival
