-- The typed dedicated-host table, from the archived records that can be loaded.
WITH records AS (FROM sku_records WHERE resourcetype = 'hostGroups/hosts')
SELECT
    record_id,
    apiversions,
    max(as_int) FILTER (capability = 'Cores') AS cores,
    max(as_int) FILTER (capability = 'vCPUsPerCore') AS vcpuspercore,
    max(as_int) FILTER (capability = 'vCPUs') AS vcpus,
    max(as_boolean) FILTER (capability = 'SupportsAutoplacement') AS supportsautoplacement,
    capacity, costs, family, kind, locationinfo, locations,
    name, resourcetype, restrictions, size, tier, run_timestamp
FROM @accepted_records
LEFT JOIN @capability_values USING (record_id)
GROUP BY ALL
