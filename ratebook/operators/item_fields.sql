-- The archived price items under the names of the rates columns, not yet checked.
SELECT
    item_id,
    currencycode AS currency_code,
    tierminimumunits AS tier_minimum_units,
    reservationterm AS reservation_term,
    retailprice AS retail_price,
    unitprice AS unit_price,
    armregionname AS arm_region_name,
    location,
    effectivestartdate AS effective_start_date,
    meterid AS meter_id,
    metername AS meter_name,
    productid AS product_id,
    skuid AS sku_id,
    productname AS product_name,
    skuname AS sku_name,
    servicename AS service_name,
    serviceid AS service_id,
    servicefamily AS service_family,
    unitofmeasure AS unit_of_measure,
    type,
    isprimarymeterregion AS is_primary_meter_region,
    armskuname AS arm_sku_name,
    savingsplan[1].unitprice AS savings_plan_unit_price_3y,
    savingsplan[1].retailprice AS savings_plan_retail_price_3y,
    savingsplan[1].term AS savings_plan_term_3y,
    savingsplan[2].unitprice AS savings_plan_unit_price_1y,
    savingsplan[2].retailprice AS savings_plan_retail_price_1y,
    savingsplan[2].term AS savings_plan_term_1y,
    run_ts AS run_timestamp
FROM price_items
