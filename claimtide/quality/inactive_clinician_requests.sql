WITH judged AS (
    SELECT request_id, r.clinician_licence, version_id,
           CASE WHEN version_id IS NULL THEN 'not_on_file'
                WHEN translate(licence_status, 'active', 'ACTIVE') IS DISTINCT FROM 'ACTIVE'
                    THEN 'not_active'
                WHEN created_on::DATE < active_from THEN 'not_yet_active'
                WHEN created_on::DATE > active_to THEN 'expired' END AS finding
    FROM requests r
    LEFT JOIN clinicians c ON c.clinician_licence = r.clinician_licence
        AND coalesce(updated_at, TIMESTAMP '-infinity') <= created_on
    WHERE created_on IS NOT NULL AND r.clinician_licence IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY updated_at DESC NULLS LAST, version_id DESC) = 1
)
SELECT * FROM judged WHERE finding IS NOT NULL
