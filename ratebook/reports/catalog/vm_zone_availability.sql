-- Each zone in which a size is offered, and the restrictions of its records that bar it.
WITH records AS (
    FROM sku_records WHERE resourcetype = 'virtualMachines' AND name <> 'null'
), regions AS (
    SELECT *, unnest(json_extract(if(json_valid(locationinfo), locationinfo, NULL), '$[*]')) AS info
    FROM records
), offered AS (
    SELECT
        record_id, run_ts, subscriptionid, name,
        lower(info ->> 'location') AS location,
        unnest(if(len(zones) > 0, zones, [NULL])) AS zone_name
    FROM (SELECT *, info ->> '$.zones[*]' AS zones FROM regions)
), limits AS (
    SELECT
        record_id,
        lower(unnest(entry ->> '$.values[*]')) AS location,
        entry ->> 'type' AS kind,
        entry ->> '$.restrictionInfo.zones[*]' AS zones,
        entry ->> 'reasonCode' AS reason
    FROM (
        SELECT
            record_id,
            unnest(json_extract(if(json_valid(restrictions), restrictions, NULL), '$[*]')) AS entry
        FROM records
    )
)
SELECT
    run_ts, subscriptionid, name, location, zone_name,
    bool_or(bars) IS NOT TRUE AS is_usable,
    min(reason) FILTER (bars) AS reason_code
FROM (
    SELECT *, kind = 'Location' OR kind = 'Zone' AND list_contains(zones, zone_name) AS bars
    FROM offered
    LEFT JOIN limits USING (record_id, location)
)
WHERE location IS NOT NULL
GROUP BY ALL
