-- The typed disk-snapshot table, from the archived records that can be loaded.
WITH records AS (FROM sku_records WHERE resourcetype = 'snapshots')
SELECT
    record_id,
    apiversions,
    capabilities,
    capacity, costs, family, kind, locationinfo, locations,
    name, resourcetype, restrictions, size, tier, run_timestamp
FROM @accepted_records
