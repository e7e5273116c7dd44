-- Per run, region and need, the smallest disk that is sufficient.
WITH records AS (
    FROM sku_records WHERE resourcetype = 'disks' AND subscriptionid = 'sub-a'
), limits AS (
    SELECT
        record_id,
        max(as_int) FILTER (capability = 'MaxSizeGiB') AS max_size_gib,
        max(as_int) FILTER (capability = 'MaxIOps') AS max_iops
    FROM @capability_values
    WHERE occurrences = 1
    GROUP BY record_id
), served AS (
    SELECT *, unnest(json_extract(if(json_valid(locations), locations, NULL), '$[*]')) AS place
    FROM records
)
SELECT
    run_ts, place ->> '$' AS location, need_gib, need_iops,
    record_id, name, size, max_size_gib, max_iops
FROM served
JOIN limits USING (record_id)
JOIN (VALUES (64, 200), (512, 2000), (4096, 15000)) AS needs(need_gib, need_iops)
    ON max_size_gib >= need_gib AND max_iops >= need_iops
WHERE json_type(place) = 'VARCHAR'
QUALIFY 1 = row_number() OVER (
    PARTITION BY run_ts, location, need_gib ORDER BY max_size_gib, max_iops, record_id
)
