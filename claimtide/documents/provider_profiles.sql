WITH linked AS (
    SELECT m.from_key AS provider_key, l.*
    FROM mappings m JOIN lookups l ON l.kind = m.kind AND l.lookup_key = m.to_key
), offered AS (
    SELECT DISTINCT s.provider_key, s.lookup_name AS name, c.lookup_name AS category
    FROM linked s LEFT JOIN lookups c ON c.kind = 'category' AND c.lookup_key = s.parent_key
    WHERE s.kind = 'provider_speciality'
)
SELECT provider_key, provider_name, provider_licence, authority_key, parent_group_key, city_key,
       phone, email, address, website, area_key, created_at, updated_at,
       list({'speciality_name': name, 'speciality_category': category}
            ORDER BY name NULLS FIRST, category NULLS FIRST) AS specialities
FROM providers JOIN offered USING (provider_key)
WHERE provider_key IN (SELECT provider_key FROM linked WHERE kind = 'provider_group')
GROUP BY ALL
