-- Each VM size walked to its root, one parent at a time.
WITH RECURSIVE records AS (
    FROM sku_records WHERE resourcetype = 'virtualMachines' AND name <> 'null'
), sizes AS (
    SELECT name, max(nullif(text, 'null')) FILTER (capability = 'ParentSize') AS parent_name
    FROM records
    LEFT JOIN @capability_entries USING (record_id)
    GROUP BY name
), walk AS (
    SELECT name, parent_name, [name] AS visited, parent_name AS upcoming FROM sizes
    UNION ALL
    SELECT walk.name, walk.parent_name, list_append(visited, upcoming), sizes.parent_name
    FROM walk
    LEFT JOIN sizes ON sizes.name = upcoming
    WHERE NOT list_contains(visited, upcoming)
)
SELECT
    name,
    parent_name,
    if(upcoming IS NULL, visited[-1], NULL) AS root_name,
    if(upcoming IS NULL, len(visited) - 1, NULL)::int AS depth,
    CASE
        WHEN upcoming IS NOT NULL THEN 'loop'
        WHEN visited[-1] IN (SELECT name FROM sizes) THEN 'ok'
        ELSE 'unknown_root'
    END AS lineage_status
FROM walk
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY name)
