WITH RECURSIVE posts AS (
    SELECT DISTINCT from_key, to_key
    FROM mappings JOIN providers ON kind = 'clinician_provider' AND provider_key = to_key
), edges AS (
    SELECT DISTINCT x.to_key AS a, y.to_key AS b FROM posts x JOIN posts y USING (from_key)
), reached(node, label) USING KEY (node) AS (
    SELECT provider_key, provider_key FROM providers
    UNION ALL
    SELECT e.b, min(r.label)
    FROM reached r JOIN edges e ON e.a = r.node JOIN recurring.reached known ON known.node = e.b
    WHERE r.label < known.label GROUP BY e.b
), sizes AS (
    SELECT label, count(DISTINCT node) AS provider_count,
           count(DISTINCT from_key) AS clinician_count
    FROM reached LEFT JOIN posts ON to_key = node GROUP BY label
)
SELECT node AS provider_key, label AS network_key, provider_count, clinician_count
FROM reached JOIN sizes USING (label)
