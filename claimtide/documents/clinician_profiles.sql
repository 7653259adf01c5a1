WITH current_clinicians AS (
    ${claimtide.domain.current_clinicians}
), workplaces AS (
    SELECT from_key,
           list({'provider_name': provider_name, 'email': email, 'address': address}
                ORDER BY provider_name NULLS FIRST, email NULLS FIRST, address NULLS FIRST) AS list
    FROM (SELECT DISTINCT from_key, provider_name, email, address
          FROM mappings JOIN providers ON kind = 'clinician_provider' AND provider_key = to_key)
    GROUP BY from_key
), languages AS (
    SELECT from_key,
           list({'language_name': lookup_name, 'language_code': code}
                ORDER BY lookup_name NULLS FIRST, code NULLS FIRST) AS list
    FROM (SELECT DISTINCT from_key, lookup_name, code
          FROM mappings m JOIN lookups l ON l.kind = 'language' AND lookup_key = to_key
          WHERE m.kind = 'clinician_language')
    GROUP BY from_key
)
SELECT clinician_key, clinician_name, clinician_licence, v.created_at, v.updated_at,
       speciality_key, s.lookup_name AS speciality_name, gender,
       category_key, c.lookup_name AS category_name,
       department_key, d.lookup_name AS department_name,
       w.list AS provider_details, l.list AS language_details
FROM current_clinicians v
JOIN lookups s ON s.kind = 'speciality' AND s.lookup_key = speciality_key
JOIN lookups c ON c.kind = 'category' AND c.lookup_key = category_key
JOIN lookups d ON d.kind = 'department' AND d.lookup_key = department_key
JOIN workplaces w ON w.from_key = clinician_key
JOIN languages l ON l.from_key = clinician_key
