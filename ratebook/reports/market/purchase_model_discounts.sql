-- The discounts of each purchase model on the on-demand price.
WITH prices AS @measure_prices
SELECT
    run_timestamp, location, os, other.purchase_model,
    count(*) AS offer_count,
    avg(1 - other.cost / on_demand.cost) AS mean_discount,
    median(1 - other.cost / on_demand.cost) AS median_discount,
    max(1 - other.cost / on_demand.cost) AS max_discount
FROM prices AS other
JOIN prices AS on_demand USING (run_timestamp, name, location, os)
WHERE on_demand.purchase_model = 'on_demand_cost' AND other.purchase_model <> 'on_demand_cost'
GROUP BY ALL
