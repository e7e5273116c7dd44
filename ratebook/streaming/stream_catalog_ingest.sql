-- The table that each landed record belongs to, and whether it can be loaded.
WITH records AS @landed_records
SELECT
    export_id,
    record_index,
    replace(lower(resourcetype), '/', '_') AS table_name,
    nullif(name, 'null') AS name,
    record_id NOT IN (SELECT record_id FROM @record_faults) AS accepted
FROM records
WHERE subscriptionid = 'sub-a' AND resourcetype IN (
    'availabilitySets', 'snapshots', 'disks', 'hostGroups/hosts', 'virtualMachines'
)
