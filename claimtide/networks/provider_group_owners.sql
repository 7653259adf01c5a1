WITH RECURSIVE owner_groups AS (
    SELECT lookup_key, parent_key FROM lookups WHERE kind = 'provider_group'
), owned(group_key, top_group_key, group_depth) AS (
    SELECT lookup_key, lookup_key, 1 FROM owner_groups
    WHERE (parent_key IN (SELECT lookup_key FROM owner_groups)) IS NOT TRUE
    UNION ALL
    SELECT lookup_key, top_group_key, group_depth + 1
    FROM owned JOIN owner_groups ON parent_key = group_key
), volumes AS (
    SELECT top_group_key, count(DISTINCT request_id) AS owner_requests
    FROM providers JOIN owned ON group_key = parent_group_key
    LEFT JOIN requests USING (provider_licence)
    GROUP BY top_group_key
)
SELECT provider_key,
       CASE WHEN group_key IS NOT NULL THEN 'owned'
            WHEN parent_group_key IN (SELECT lookup_key FROM owner_groups) THEN 'circular'
            ELSE 'independent' END AS ownership,
       top_group_key, group_depth, owner_requests
FROM providers LEFT JOIN owned ON group_key = parent_group_key
LEFT JOIN volumes USING (top_group_key)
