WITH quartiles AS (
    SELECT activity_code,
           list_sort(list(requested_amt))[(count(*) + 3) // 4] AS lower_quartile,
           list_sort(list(requested_amt))[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM request_activities WHERE requested_amt IS NOT NULL
    GROUP BY activity_code HAVING count(*) >= 20
)
SELECT activity_id, request_id, activity_code, requested_amt, lower_quartile, upper_quartile
FROM request_activities JOIN quartiles USING (activity_code)
WHERE requested_amt > upper_quartile + 3 * (upper_quartile - lower_quartile)
