-- The cheaper commitment for each offer, system and term.
WITH prices AS @measure_prices
SELECT
    run_timestamp, name, location, os,
    if(suffix(other.purchase_model, '1_year'), 1, 3) AS term_years,
    split_part(other.purchase_model, '_', 1) AS purchase_model,
    other.cost AS committed_price,
    on_demand.cost AS on_demand_price,
    other.cost / on_demand.cost AS break_even_share
FROM prices AS other
JOIN prices AS on_demand USING (run_timestamp, name, location, os)
WHERE on_demand.purchase_model = 'on_demand_cost' AND other.purchase_model LIKE '%year%'
QUALIFY 1 = row_number() OVER (
    PARTITION BY run_timestamp, name, location, os, term_years
    ORDER BY other.cost, other.purchase_model DESC
)
