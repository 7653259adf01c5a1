WITH items AS (
    SELECT DISTINCT request_id, activity_code AS drug_code
    FROM request_activities WHERE activity_type = 'Drug' AND activity_code IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY drug_code) AS n FROM items
)
SELECT a.drug_code AS drug_a, b.drug_code AS drug_b, count(*) AS together,
       a.n AS count_a, b.n AS count_b,
       count(*) * (SELECT count(DISTINCT request_id) FROM items) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON b.request_id = a.request_id AND a.drug_code < b.drug_code
GROUP BY a.drug_code, b.drug_code, a.n, b.n
HAVING count(*) >= 3
