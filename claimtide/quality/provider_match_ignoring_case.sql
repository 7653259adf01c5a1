WITH folded AS (
    SELECT provider_licence, translate(
        rtrim(provider_licence, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS alike
    FROM (SELECT provider_licence FROM requests UNION SELECT provider_licence FROM providers)
), matches AS (
    SELECT request_id, r.provider_licence, count(provider_key) AS candidates,
           min(provider_key) AS loose_key,
           min(provider_key) FILTER (p.provider_licence = r.provider_licence) AS exact_key
    FROM (FROM requests LEFT JOIN folded USING (provider_licence)) r
    LEFT JOIN (FROM providers JOIN folded USING (provider_licence)) p USING (alike)
    GROUP BY ALL
)
SELECT request_id, provider_licence, coalesce(exact_key, loose_key) AS provider_key,
       CASE WHEN exact_key IS NOT NULL THEN 'exact' WHEN candidates > 0 THEN 'loose'
            ELSE 'none' END AS match_kind,
       candidates
FROM matches
