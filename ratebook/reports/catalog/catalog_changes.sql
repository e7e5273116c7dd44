-- The SKUs added to or removed from a subscription's region from each announced run to the next.
WITH runs AS (
    SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS previous_run
    FROM deliveries
    GROUP BY run_ts
    QUALIFY previous_run IS NOT NULL
), served AS (
    SELECT *, unnest(json_extract(if(json_valid(locations), locations, NULL), '$[*]')) AS place
    FROM sku_records
    WHERE name <> 'null'
), listed AS (
    SELECT
        run_ts AS listed_in,
        struct_pack(
            subscriptionid, resourcetype, name,
            size := nullif(size, 'null'), location := (place ->> '$')
        ) AS listing
    FROM served
    WHERE json_type(place) = 'VARCHAR'
), earlier AS (
    SELECT run_ts, unnest(listing), previous_run FROM runs JOIN listed ON listed_in = previous_run
), later AS (
    SELECT run_ts, unnest(listing), previous_run FROM runs JOIN listed ON listed_in = run_ts
)
SELECT *, 'added' AS change_kind FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
