-- Per feed, the keys that entries have and no load knows, and the known keys that entries lack.
WITH known(feed, known_keys) AS (VALUES
    ('catalog', [
        'resourceType', 'name', 'locations', 'capabilities', 'locationInfo', 'restrictions',
        'apiVersions', 'capacity', 'costs', 'family', 'kind', 'size', 'tier'
    ]),
    ('prices', [
        'currencyCode', 'tierMinimumUnits', 'reservationTerm', 'retailPrice', 'unitPrice',
        'armRegionName', 'location', 'effectiveStartDate', 'meterId', 'meterName', 'productId',
        'skuId', 'productName', 'skuName', 'serviceName', 'serviceId', 'serviceFamily',
        'unitOfMeasure', 'type', 'isPrimaryMeterRegion', 'armSkuName', 'savingsPlan'
    ])
), entries(feed, document_id, entry) AS (
    SELECT 'catalog', export_id, unnest(if(json_valid(body), body, NULL) ->> '$[*]')
    FROM sku_exports
    UNION ALL
    SELECT 'prices', page_id, unnest(if(json_valid(body), body, NULL) ->> '$.Items[*]')
    FROM price_pages
), compared AS (
    SELECT *, unnest(list_distinct(given_keys || known_keys)) AS key_name
    FROM (
        SELECT *, try(json_keys(entry)) AS given_keys
        FROM entries
        WHERE try(json_type(entry)) = 'OBJECT'
    )
    JOIN known USING (feed)
)
SELECT
    feed,
    key_name,
    if(list_contains(known_keys, key_name), 'missing', 'unknown') AS drift_kind,
    count(*) AS entry_count,
    min(document_id) AS example_id
FROM compared
WHERE list_contains(known_keys, key_name) <> list_contains(given_keys, key_name)
    AND NOT (feed = 'prices' AND key_name IN ('reservationTerm', 'savingsPlan'))
GROUP BY ALL
