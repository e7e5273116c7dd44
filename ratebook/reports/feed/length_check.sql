-- Every text of an archived price item that is too long for its column.
SELECT
    item_id,
    column_name,
    length(text)::int AS actual_length,
    CASE
        WHEN column_name = 'currency_code' THEN 10
        WHEN column_name IN ('type', 'unit_of_measure') OR column_name LIKE '%term%' THEN 50
        ELSE 100
    END AS max_length
FROM @item_fields
UNPIVOT (text FOR column_name IN (
    currency_code, reservation_term, arm_region_name, location, meter_id, meter_name, product_id,
    sku_id, product_name, sku_name, service_name, service_id, service_family, unit_of_measure, type,
    arm_sku_name, savings_plan_term_3y, savings_plan_term_1y
))
WHERE actual_length > max_length
