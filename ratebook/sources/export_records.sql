-- Every record of the exports that are well-formed JSON arrays, with its fields as text.
WITH records AS (
    SELECT export_id, subscriptionid, unnest(list) AS record, generate_subscripts(list, 1) AS place
    FROM (SELECT *, json_extract(if(json_valid(body), body, NULL), '$[*]') AS list FROM sku_exports)
)
SELECT
    export_id,
    (place - 1)::int AS record_index,
    subscriptionid,
    record ->> 'resourceType' AS resourcetype,
    record ->> 'name' AS name,
    record ->> 'locations' AS locations,
    record ->> 'capabilities' AS capabilities,
    record ->> 'locationInfo' AS locationinfo,
    record ->> 'restrictions' AS restrictions,
    record ->> 'apiVersions' AS apiversions,
    record ->> 'capacity' AS capacity,
    record ->> 'costs' AS costs,
    record ->> 'family' AS family,
    record ->> 'kind' AS kind,
    record ->> 'size' AS size,
    record ->> 'tier' AS tier
FROM records
