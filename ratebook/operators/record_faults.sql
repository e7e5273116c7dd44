-- Every field that keeps a record of the relation `records` from being loaded.
WITH used AS (
    SELECT entry.*, known.kind
    FROM @capability_values AS entry
    JOIN records USING (record_id)
    JOIN @known_capabilities AS known USING (resourcetype, capability)
    QUALIFY capability <> 'MaxNetworkInterfaceS'
        OR NOT bool_or(capability = 'MaxNetworkInterfaces') OVER (PARTITION BY record_id)
)
SELECT record_id, capability AS field_name, if(occurrences > 1, 'repeated', 'unreadable') AS reason
FROM used
WHERE occurrences > 1 OR as_string IS NOT NULL AND CASE kind
    WHEN 'int' THEN as_int IS NULL
    WHEN 'decimal' THEN as_decimal IS NULL
    WHEN 'boolean' THEN as_boolean IS NULL
    WHEN 'date' THEN as_date IS NULL
END
UNION ALL
SELECT record_id, 'capabilities', 'malformed'
FROM records
WHERE NOT json_valid(capabilities)
    AND resourcetype IN ('availabilitySets', 'disks', 'hostGroups/hosts', 'virtualMachines')
UNION ALL
SELECT record_id, 'locations', 'not_single'
FROM @listings
WHERE resourcetype = 'virtualMachines'
    AND location IS NULL
    AND locations <> 'null'
    AND regexp_replace(locations, '\s', '', 'g') <> '[]'
