WITH coded_lookups AS (
    SELECT * FROM lookups QUALIFY lookup_key = min(lookup_key) OVER (PARTITION BY kind, code)
), denied AS (
    SELECT auth_receiver, coalesce(line_denial_code, denial_code) AS reason_code,
           count(*) AS denied_lines, coalesce(sum(net_amt), 0) AS denied_amount
    FROM authorization_activities JOIN authorizations USING (auth_key)
    WHERE coalesce(payment_amt, 0) <= 0 AND auth_receiver IS NOT NULL AND reason_code IS NOT NULL
    GROUP BY ALL
)
SELECT auth_receiver,
       row_number() OVER (
           PARTITION BY auth_receiver ORDER BY denied_amount DESC, reason_code)::INT AS place,
       reason_code, lookup_name AS reason_name, denied_lines, denied_amount
FROM denied LEFT JOIN coded_lookups ON kind = 'denial_reason' AND code = reason_code
QUALIFY place <= 3
