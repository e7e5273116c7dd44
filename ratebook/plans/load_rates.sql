-- The typed rates of one run, from the items of its landed pages that can be loaded.
SELECT
    page_id,
    item_index,
    max(as_string) FILTER (field_name = 'currency_code') AS currency_code,
    max(as_decimal) FILTER (field_name = 'tier_minimum_units') AS tier_minimum_units,
    max(as_string) FILTER (field_name = 'reservation_term') AS reservation_term,
    max(as_decimal) FILTER (field_name = 'retail_price') AS retail_price,
    max(as_decimal) FILTER (field_name = 'unit_price') AS unit_price,
    max(as_string) FILTER (field_name = 'arm_region_name') AS arm_region_name,
    max(as_string) FILTER (field_name = 'location') AS location,
    max(as_time) FILTER (field_name = 'effective_start_date') AS effective_start_date,
    max(as_string) FILTER (field_name = 'meter_id') AS meter_id,
    max(as_string) FILTER (field_name = 'meter_name') AS meter_name,
    max(as_string) FILTER (field_name = 'product_id') AS product_id,
    max(as_string) FILTER (field_name = 'sku_id') AS sku_id,
    max(as_string) FILTER (field_name = 'product_name') AS product_name,
    max(as_string) FILTER (field_name = 'sku_name') AS sku_name,
    max(as_string) FILTER (field_name = 'service_name') AS service_name,
    max(as_string) FILTER (field_name = 'service_id') AS service_id,
    max(as_string) FILTER (field_name = 'service_family') AS service_family,
    max(as_string) FILTER (field_name = 'unit_of_measure') AS unit_of_measure,
    max(as_string) FILTER (field_name = 'type') AS type,
    max(as_boolean) FILTER (field_name = 'is_primary_meter_region') AS is_primary_meter_region,
    max(as_string) FILTER (field_name = 'arm_sku_name') AS arm_sku_name,
    max(as_decimal) FILTER (field_name = 'savings_plan_unit_price_3y')
        AS savings_plan_unit_price_3y,
    max(as_decimal) FILTER (field_name = 'savings_plan_retail_price_3y')
        AS savings_plan_retail_price_3y,
    max(as_string) FILTER (field_name = 'savings_plan_term_3y') AS savings_plan_term_3y,
    max(as_decimal) FILTER (field_name = 'savings_plan_unit_price_1y')
        AS savings_plan_unit_price_1y,
    max(as_decimal) FILTER (field_name = 'savings_plan_retail_price_1y')
        AS savings_plan_retail_price_1y,
    max(as_string) FILTER (field_name = 'savings_plan_term_1y') AS savings_plan_term_1y,
    timestamp '2025-02-22' AS run_timestamp
FROM @page_values
ANTI JOIN @page_item_rejects USING (page_id, item_index)
GROUP BY page_id, item_index
