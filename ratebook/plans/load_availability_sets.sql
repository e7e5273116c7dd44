-- The typed availability-set table, from the archived records that can be loaded.
WITH records AS (FROM sku_records WHERE resourcetype = 'availabilitySets')
SELECT
    record_id,
    apiversions,
    max(as_int::text) FILTER (capability = 'MaximumPlatformFaultDomainCount')
        AS maximumplatformfaultdomaincount,
    capacity, costs, family, kind, locationinfo AS locationsinfo, locations,
    name, resourcetype, restrictions, size, tier, run_timestamp
FROM @accepted_records
LEFT JOIN @capability_values USING (record_id)
GROUP BY ALL
