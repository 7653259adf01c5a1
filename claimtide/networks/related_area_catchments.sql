WITH RECURSIVE areas AS (
    SELECT * FROM lookups WHERE kind = 'area'
), edges AS (
    SELECT x.lookup_key AS a, y.lookup_key AS b
    FROM areas x JOIN areas y
        ON list_contains(x.related_codes, y.code) OR list_contains(y.related_codes, x.code)
), reached(node, label) USING KEY (node) AS (
    SELECT lookup_key, lookup_key FROM areas
    UNION ALL
    SELECT e.b, min(r.label)
    FROM reached r JOIN edges e ON e.a = r.node JOIN recurring.reached known ON known.node = e.b
    WHERE r.label < known.label GROUP BY e.b
), licensed_providers AS (
    SELECT * FROM providers
    QUALIFY provider_key = min(provider_key) OVER (PARTITION BY provider_licence)
), provider_lines AS (
    SELECT provider_key, count(*) AS n
    FROM (SELECT DISTINCT * FROM report_lines) JOIN licensed_providers USING (provider_licence)
    GROUP BY provider_key
)
SELECT label AS catchment_key, count(DISTINCT node) AS area_count,
       count(provider_key) AS provider_count, coalesce(sum(n), 0)::BIGINT AS line_count
FROM reached LEFT JOIN providers ON area_key = node LEFT JOIN provider_lines USING (provider_key)
GROUP BY label
