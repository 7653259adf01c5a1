WITH standing AS (
    SELECT *, (clinician_licence, speciality_key, department_key, facility_licence, licence_status)
              AS tracked
    FROM clinicians WHERE updated_at IS NOT NULL
    QUALIFY version_id = max(version_id) OVER (PARTITION BY clinician_key, updated_at)
), starts AS (
    SELECT * FROM standing
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (
        PARTITION BY clinician_key ORDER BY updated_at)
)
SELECT clinician_key, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY clinician_key ORDER BY updated_at) AS valid_to,
       valid_to IS NULL AS is_current,
       clinician_licence, speciality_key, department_key, facility_licence, licence_status
FROM starts
