-- Per run, its manifests and its rows in all, repeated and late.
WITH manifests AS (
    SELECT run_ts, count(*) AS sent, min(completed_at) AS completed_at FROM deliveries GROUP BY ALL
), landed AS (
    SELECT run_ts, 'record' AS feed, landed_at FROM sku_records
    UNION ALL
    SELECT run_ts, 'item', landed_at FROM price_items
    UNION ALL
    SELECT run_ts, 'distinct record', NULL
    FROM (SELECT DISTINCT * EXCLUDE (record_id, landed_at) FROM sku_records)
    UNION ALL
    SELECT run_ts, 'distinct item', NULL
    FROM (SELECT DISTINCT * EXCLUDE (item_id, landed_at) FROM price_items)
)
SELECT
    run_ts,
    coalesce(sent, 0) AS manifest_count,
    completed_at,
    count(*) FILTER (feed = 'record') AS record_count,
    count(*) FILTER (feed = 'item') AS item_count,
    record_count - count(*) FILTER (feed = 'distinct record') AS repeated_records,
    item_count - count(*) FILTER (feed = 'distinct item') AS repeated_items,
    count(*) FILTER (feed = 'record' AND landed_at > completed_at) AS late_records,
    count(*) FILTER (feed = 'item' AND landed_at > completed_at) AS late_items
FROM manifests
FULL JOIN landed USING (run_ts)
GROUP BY run_ts, sent, completed_at
