WITH by_time(load_name) AS (
    SELECT unnest(['clinicians', 'providers', 'country', 'province', 'city', 'area', 'authority',
                   'language', 'speciality', 'category', 'department', 'provider_speciality',
                   'provider_group'])
), by_key(load_name) AS (
    SELECT unnest(['payer', 'payer_type', 'benefit', 'currency', 'policies'])
), masters(name, row_key, updated_at) AS (
    SELECT kind, lookup_key, updated_at FROM lookups
    UNION ALL SELECT 'clinicians', clinician_key, updated_at FROM clinicians
    UNION ALL SELECT 'providers', provider_key, updated_at FROM providers
    UNION ALL SELECT 'policies', policy_key, NULL FROM policies
)
SELECT load_name, count(DISTINCT row_key) AS rows_stored,
       coalesce(max(updated_at), TIMESTAMP '1900-01-01 23:00:01') AS mark_time,
       NULL::BIGINT AS mark_key
FROM by_time LEFT JOIN masters ON name = load_name AND updated_at > TIMESTAMP '1900-01-01 23:00:01'
GROUP BY load_name
UNION ALL
SELECT load_name, count(row_key), NULL, coalesce(max(row_key), 0)
FROM by_key LEFT JOIN masters ON name = load_name AND row_key > 0
GROUP BY load_name
UNION ALL
SELECT 'payer_profiles', count(*), NULL, NULL FROM (${claimtide.documents.payer_profiles})
UNION ALL
SELECT 'provider_profiles', count(*), NULL, NULL FROM (${claimtide.documents.provider_profiles})
UNION ALL
SELECT 'clinician_profiles', count(*), NULL, NULL FROM (${claimtide.documents.clinician_profiles})
UNION ALL
SELECT 'policy_details_load', count(*), NULL, NULL FROM (${claimtide.plans.policy_details})
WHERE policy_key > 0
