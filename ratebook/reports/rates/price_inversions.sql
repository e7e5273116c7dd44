-- The measures of the archived runs' matrix that exceed one which should be at least as dear.
WITH vm_pricing_history AS @vm_price_matrix, prices AS @measure_prices
SELECT
    run_timestamp, name, location,
    low.os || '_' || low.purchase_model AS measure_name,
    low.cost AS price,
    high.os || '_' || high.purchase_model AS ceiling_name,
    high.cost AS ceiling_price
FROM prices AS low
JOIN prices AS high USING (run_timestamp, name, location)
WHERE low.cost > high.cost AND ceiling_name IN (
    if(low.purchase_model = 'on_demand_cost', 'windows', low.os) || '_on_demand_cost',
    replace(measure_name, '3_years', '1_year')
)
