WITH times(table_name, column_name, moment) AS (
    SELECT 'requests', 'created_on', created_on FROM requests
    UNION ALL SELECT 'authorizations', 'answered_on', answered_on FROM authorizations
    UNION ALL SELECT 'clinicians', 'updated_at', updated_at FROM clinicians
    UNION ALL SELECT 'providers', 'updated_at', updated_at FROM providers
    UNION ALL SELECT 'drugs', 'updated_at', updated_at FROM drugs
    UNION ALL SELECT 'lookups', 'updated_at', updated_at FROM lookups
), judged AS (
    SELECT *, moment > TIMESTAMP '1900-01-01 23:00:01' AS is_loadable,
           count(*) OVER (PARTITION BY table_name, moment) AS sharing
    FROM times
)
SELECT table_name, column_name, count(*) AS total_rows, count(*) - count(moment) AS undated_rows,
       count(*) FILTER (NOT is_loadable) AS placeholder_rows,
       count(*) FILTER (is_loadable AND sharing > 1) AS tied_rows,
       coalesce(max(sharing) FILTER (is_loadable), 0) AS largest_tie
FROM judged GROUP BY table_name, column_name
