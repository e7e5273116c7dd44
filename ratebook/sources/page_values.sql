-- Every value of every item of the landed pages, by rates column, read as each type.
WITH items AS (
    SELECT page_id, unnest(list) AS item, (generate_subscripts(list, 1) - 1)::int AS item_index
    FROM (
        SELECT page_id, json_extract(if(json_valid(body), body, NULL), '$.Items[*]') AS list
        FROM price_pages
    )
), fields AS (
    SELECT
        page_id,
        item_index,
        item ->> 'currencyCode' AS currency_code,
        item ->> 'tierMinimumUnits' AS tier_minimum_units,
        item ->> 'reservationTerm' AS reservation_term,
        item ->> 'retailPrice' AS retail_price,
        item ->> 'unitPrice' AS unit_price,
        item ->> 'armRegionName' AS arm_region_name,
        item ->> 'location' AS location,
        item ->> 'effectiveStartDate' AS effective_start_date,
        item ->> 'meterId' AS meter_id,
        item ->> 'meterName' AS meter_name,
        item ->> 'productId' AS product_id,
        item ->> 'skuId' AS sku_id,
        item ->> 'productName' AS product_name,
        item ->> 'skuName' AS sku_name,
        item ->> 'serviceName' AS service_name,
        item ->> 'serviceId' AS service_id,
        item ->> 'serviceFamily' AS service_family,
        item ->> 'unitOfMeasure' AS unit_of_measure,
        item ->> 'type' AS type,
        item ->> 'isPrimaryMeterRegion' AS is_primary_meter_region,
        item ->> 'armSkuName' AS arm_sku_name,
        item ->> '$.savingsPlan[0].unitPrice' AS savings_plan_unit_price_3y,
        item ->> '$.savingsPlan[0].retailPrice' AS savings_plan_retail_price_3y,
        item ->> '$.savingsPlan[0].term' AS savings_plan_term_3y,
        item ->> '$.savingsPlan[1].unitPrice' AS savings_plan_unit_price_1y,
        item ->> '$.savingsPlan[1].retailPrice' AS savings_plan_retail_price_1y,
        item ->> '$.savingsPlan[1].term' AS savings_plan_term_1y
    FROM items
)
SELECT
    *,
    lower(trim(as_string, ' ')) AS bare,
    if(
        regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
        try_cast(bare AS decimal(24, 10)),
        NULL
    ) AS as_decimal,
    CASE
        WHEN bare = '' THEN NULL
        WHEN bare IN ('1', 'on') OR prefix('true', bare) OR prefix('yes', bare) THEN true
        WHEN bare IN ('0', 'of', 'off') OR prefix('false', bare) OR prefix('no', bare) THEN false
    END AS as_boolean,
    try_strptime(regexp_extract(as_string, '^\d{4}-\d\d-\d\d'), '%Y-%m-%d') AS as_time
FROM fields
UNPIVOT INCLUDE NULLS (as_string FOR field_name IN (COLUMNS(* EXCLUDE (page_id, item_index))))
