-- The items of each run by the ten minutes in which they landed.
SELECT
    run_ts,
    time_bucket(INTERVAL 10 MINUTES, landed_at) AS window_start,
    count(*) AS item_count,
    count(*) FILTER (servicename = 'Virtual Machines') AS vm_items,
    count(*) FILTER (unitprice IS NULL) AS unpriced_items,
    count(*) FILTER (ifnull(armskuname, '') = '' OR ifnull(armregionname, '') = '') AS keyless_items
FROM price_items
GROUP BY ALL
