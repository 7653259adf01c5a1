WITH items AS (
    SELECT DISTINCT request_id, activity_code AS drug_code
    FROM request_activities WHERE activity_type = 'Drug' AND activity_code IS NOT NULL
), originals AS (
    SELECT * FROM requests JOIN items USING (request_id)
    WHERE channel = 'eRx'
      AND member_id IS NOT NULL AND auth_ref IS NOT NULL AND transaction_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY member_id, drug_code, auth_ref ORDER BY transaction_date, request_id) = 1
)
SELECT request_id, drug_code, member_id, lag(request_id) OVER course AS previous_request_id,
       (transaction_date::DATE - lag(transaction_date::DATE) OVER course)::INT AS gap_days,
       coalesce(provider_licence <> lag(provider_licence) OVER course, false) AS other_provider
FROM originals
WINDOW course AS (PARTITION BY member_id, drug_code ORDER BY transaction_date, request_id)
QUALIFY gap_days <= 7
