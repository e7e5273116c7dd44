-- The hourly price that each row of the relation `rates` quotes for each measure it counts toward.
WITH labelled AS (
    SELECT
        * REPLACE (arm_region_name AS location),
        arm_sku_name AS name,
        CASE regexp_extract(product_name, '(Series|Basic|Windows)$')
            WHEN 'Windows' THEN 'windows' WHEN 'Series' THEN 'linux' WHEN 'Basic' THEN 'linux'
        END AS os,
        len(regexp_extract_all(sku_name, '[[:space:]]+')) + 1 AS tokens,
        suffix(sku_name, 'Spot') AS says_spot,
        replace(unit_price::text, '.', '')::hugeint AS ticks
    FROM rates
), models(model, price_type, hours) AS (VALUES
    ('on_demand_cost', 'Consumption', 1),
    ('spot_cost', 'Consumption', 1),
    ('savings_price_1_year', 'Consumption', 1),
    ('savings_price_3_years', 'Consumption', 1),
    ('reservation_1_year', 'Reservation', 8760),
    ('reservation_3_years', 'Reservation', 26280)
)
SELECT
    labelled.*,
    os || '_' || model AS measure_name,
    CASE model
        WHEN 'savings_price_1_year' THEN savings_plan_unit_price_1y
        WHEN 'savings_price_3_years' THEN savings_plan_unit_price_3y
        ELSE (sign(ticks) * ((2 * abs(ticks) + hours) // (2 * hours)))::decimal(24) * 0.0000000001
    END::decimal(24, 10) AS price
FROM labelled
JOIN models ON type = price_type
WHERE os IS NOT NULL AND CASE model
    WHEN 'on_demand_cost' THEN tokens <= if(says_spot, 1, 2)
    WHEN 'spot_cost' THEN says_spot OR tokens = 3
    WHEN 'savings_price_1_year' THEN savings_plan_term_1y = '1 Year'
    WHEN 'savings_price_3_years' THEN savings_plan_term_3y = '3 Years'
    WHEN 'reservation_1_year' THEN reservation_term = '1 Year'
    WHEN 'reservation_3_years' THEN reservation_term = '3 Years'
END
