WITH loaded_clinicians AS (
    SELECT * FROM clinicians WHERE updated_at > TIMESTAMP '1900-01-01 23:00:01'
), loaded_providers AS (
    SELECT * FROM providers WHERE updated_at > TIMESTAMP '1900-01-01 23:00:01'
), loaded_drugs AS (
    SELECT * FROM drugs WHERE updated_at > TIMESTAMP '1900-01-01 23:00:01'
), loaded_lookups AS (
    SELECT * FROM lookups
    WHERE kind IN ('diagnosis', 'diagnosis_range', 'denial_reason', 'payer') AND lookup_key > 0
), jobs(job_name, rows_stored) AS (
    SELECT 'static_dimension_load',
           (SELECT count(DISTINCT clinician_key) FROM loaded_clinicians)
           + (SELECT count(*) FROM loaded_providers) + (SELECT count(*) FROM loaded_drugs)
           + (SELECT count(*) FROM loaded_lookups)
    UNION ALL
    SELECT 'master_data_load', sum(rows_stored)::BIGINT FROM (${claimtide.plans.master_data_load})
    UNION ALL
    SELECT 'prior_request_docs', count(*) FROM (${claimtide.documents.prior_request_docs})
    UNION ALL
    SELECT 'erx_request_docs', count(*) FROM (
        WITH clinicians AS (FROM loaded_clinicians), providers AS (FROM loaded_providers),
             drugs AS (FROM loaded_drugs), lookups AS (FROM loaded_lookups)
        SELECT * FROM (${claimtide.documents.erx_request_docs}))
)
SELECT 1 AS cycle_no, job_name, rows_stored FROM jobs
