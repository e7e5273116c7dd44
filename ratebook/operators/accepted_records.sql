-- The subscription's records in the relation `records` that can be loaded, with cleaned text.
SELECT
    record_id,
    nullif(resourcetype, 'null') AS resourcetype,
    nullif(name, 'null') AS name,
    nullif(locations, 'null') AS locations,
    nullif(capabilities, 'null') AS capabilities,
    nullif(apiversions, 'null') AS apiversions,
    nullif(capacity, 'null') AS capacity,
    nullif(costs, 'null') AS costs,
    nullif(family, 'null') AS family,
    nullif(kind, 'null') AS kind,
    nullif(size, 'null') AS size,
    nullif(tier, 'null') AS tier,
    locationinfo,
    nullif(restrictions, '[]') AS restrictions,
    location,
    run_ts AS run_timestamp
FROM @listings
ANTI JOIN @record_faults USING (record_id)
WHERE subscriptionid = 'sub-a'
