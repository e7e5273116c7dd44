-- The item behind each price in the matrix.
WITH rates AS @normalize_rates
SELECT
    run_timestamp, name, location, measure_name,
    price, item_id, currency_code, effective_start_date,
    count(*) OVER rivals AS item_count
FROM @measure_quotes
SEMI JOIN @vm_price_matrix USING (run_timestamp, name, location)
WHERE price IS NOT NULL
WINDOW rivals AS (PARTITION BY run_timestamp, name, location, measure_name)
QUALIFY row_number() OVER (rivals ORDER BY price DESC, item_id DESC) = 1
