WITH payments AS (
    SELECT auth_key, sum(payment_amt) AS paid FROM authorization_activities GROUP BY auth_key
), open_days AS (
    SELECT auth_sender, paid,
           unnest(generate_series(greatest(valid_from::DATE, DATE '2020-01-01'),
                                  least(valid_to::DATE, DATE '2021-03-31'),
                                  INTERVAL 1 DAY))::DATE AS open_day
    FROM authorizations JOIN payments USING (auth_key)
    WHERE paid > 0 AND valid_from <= valid_to
)
SELECT auth_sender, open_day, count(*) AS open_count, sum(paid) AS open_amount
FROM open_days GROUP BY ALL
