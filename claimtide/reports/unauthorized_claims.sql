WITH claims AS (
    SELECT DISTINCT *, auth_ref IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM report_lines b
        WHERE b.auth_ref = l.auth_ref AND b.line_source IN ('eRx', 'Prior')) AS unbacked
    FROM report_lines l WHERE line_source = 'Claim'
)
SELECT provider_licence, strftime(line_date, '%Y-%m') AS line_month, count(*) AS claim_lines,
       count(*) - count(auth_ref) AS lines_without_ref,
       count(*) FILTER (unbacked) AS unbacked_lines,
       count(DISTINCT auth_ref) FILTER (unbacked) AS unbacked_refs
FROM claims GROUP BY ALL
