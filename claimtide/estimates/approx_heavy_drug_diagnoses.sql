SELECT drug_code, diagnosis_code, count(*) AS approx_count,
       (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM report_lines WHERE drug_code IS NOT NULL AND diagnosis_code IS NOT NULL
GROUP BY drug_code, diagnosis_code
QUALIFY approx_count * 2000 >= total_lines
