-- Every value that keeps an item of the landed pages from being loaded.
SELECT
    page_id,
    item_index,
    field_name,
    CASE
        WHEN field_name LIKE '%price%' OR field_name = 'tier_minimum_units'
            THEN if(as_decimal IS NULL, 'unreadable', NULL)
        WHEN field_name = 'is_primary_meter_region' THEN if(as_boolean IS NULL, 'unreadable', NULL)
        WHEN field_name = 'effective_start_date' THEN if(as_time IS NULL, 'unreadable', NULL)
        WHEN length(as_string) > CASE
            WHEN field_name = 'currency_code' THEN 10
            WHEN field_name IN ('type', 'unit_of_measure') OR field_name LIKE '%term%' THEN 50
            ELSE 100
        END THEN 'too_long'
    END AS reason
FROM @page_values
WHERE as_string IS NOT NULL AND reason IS NOT NULL
