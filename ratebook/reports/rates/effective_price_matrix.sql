-- The price matrix of the dollar prices in force, with savings plans read by term.
WITH records AS (FROM sku_records), rates AS (
    SELECT * REPLACE (
        price_1_year AS savings_plan_unit_price_1y,
        '1 Year' AS savings_plan_term_1y,
        price_3_years AS savings_plan_unit_price_3y,
        '3 Years' AS savings_plan_term_3y
    )
    FROM @normalize_rates
    LEFT JOIN @savings_plans_by_term USING (item_id)
    WHERE currency_code = 'USD' AND effective_start_date <= run_timestamp
    QUALIFY 1 = row_number() OVER (
        PARTITION BY
            run_timestamp, arm_sku_name, arm_region_name, product_name, sku_name,
            meter_id, type, reservation_term, tier_minimum_units
        ORDER BY effective_start_date DESC, item_id DESC
    )
)
FROM @price_matrix
