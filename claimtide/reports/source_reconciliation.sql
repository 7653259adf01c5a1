WITH distinct_lines AS (
    SELECT DISTINCT * FROM report_lines
    WHERE line_source IN ('eRx', 'Prior', 'Claim') AND drug_code IS NOT NULL
), quantities AS (
    SELECT auth_ref, drug_code,
           sum(coalesce(quantity, 1)) FILTER (line_source = 'eRx') AS erx_qty,
           sum(coalesce(quantity, 1)) FILTER (line_source = 'Prior') AS prior_qty,
           sum(coalesce(quantity, 1)) FILTER (line_source = 'Claim') AS claim_qty
    FROM distinct_lines
    WHERE auth_ref IN (SELECT auth_ref FROM distinct_lines WHERE line_source = 'Claim')
      AND auth_ref IN (SELECT auth_ref FROM distinct_lines WHERE line_source <> 'Claim')
    GROUP BY ALL
)
SELECT *, CASE WHEN coalesce(erx_qty, prior_qty) IS NULL THEN 'not_requested'
               WHEN claim_qty IS NULL THEN 'not_claimed'
               WHEN claim_qty > coalesce(erx_qty, prior_qty) THEN 'over'
               WHEN claim_qty < coalesce(erx_qty, prior_qty) THEN 'under'
               ELSE 'equal' END AS finding
FROM quantities
