-- The offers of each run that only the catalog has, or only the price feed.
WITH records AS (
    FROM sku_records
    WHERE resourcetype = 'virtualMachines' AND subscriptionid = 'sub-a' AND name <> 'null'
), pairs AS (
    SELECT run_ts, name, location, 'no_rate' AS gap_kind, count(*) AS row_count
    FROM @listings
    WHERE location IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT run_ts, armskuname, armregionname, 'no_catalog', count(*)
    FROM price_items
    WHERE servicename = 'Virtual Machines' AND armskuname <> '' AND armregionname <> ''
    GROUP BY ALL
)
SELECT own.*, count(other.name) > 0 AS case_only
FROM pairs AS own
LEFT JOIN pairs AS other
    ON other.gap_kind <> own.gap_kind
    AND other.run_ts = own.run_ts
    AND lower(other.name) = lower(own.name)
    AND lower(other.location) = lower(own.location)
GROUP BY ALL
HAVING bool_or(other.name = own.name AND other.location = own.location) IS NOT TRUE
