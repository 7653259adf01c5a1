WITH visits AS (
    SELECT member_id, request_id, transaction_date,
           coalesce(transaction_date > lag(transaction_date) OVER (
               PARTITION BY member_id ORDER BY transaction_date) + INTERVAL 720 HOUR, true) AS opens,
           (SELECT sum(requested_amt) FROM request_activities x
            WHERE x.request_id = r.request_id) AS amount,
           (SELECT list(diagnosis_code) FROM request_diagnoses g
            WHERE g.request_id = r.request_id AND diagnosis_type = 'Principal') AS codes
    FROM requests r WHERE member_id IS NOT NULL AND transaction_date IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY member_id ORDER BY transaction_date) AS episode_no
    FROM visits
), episodes AS (
    SELECT member_id, episode_no,
           {'started': min(transaction_date), 'ended': max(transaction_date),
            'request_ids': list(request_id ORDER BY request_id),
            'principal_codes': list_sort(list_distinct(flatten(list(coalesce(codes, []))))),
            'requested_total': coalesce(sum(amount), 0)} AS episode
    FROM numbered GROUP BY member_id, episode_no
)
SELECT member_id, list(episode ORDER BY episode_no) AS episodes FROM episodes GROUP BY member_id
