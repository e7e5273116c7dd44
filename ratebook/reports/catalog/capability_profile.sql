-- Counts for each capability name of each resource type.
WITH records AS (FROM sku_records)
SELECT
    resourcetype,
    capability,
    count(*) AS entry_count,
    count(DISTINCT record_id) AS record_count,
    count(DISTINCT nullif(text, 'null')) AS value_count,
    count(*) - count(nullif(text, 'null')) AS missing_count,
    min(run_ts) AS first_run,
    max(run_ts) AS last_run,
    count(known.kind) > 0 AS is_loaded
FROM records
JOIN @capability_entries USING (record_id)
LEFT JOIN @known_capabilities AS known USING (resourcetype, capability)
WHERE capability IS NOT NULL
GROUP BY ALL
