-- Per snapshot, size and system, the cheapest region and the range of prices.
SELECT
    run_timestamp, name, os,
    first(location ORDER BY cost, location) AS cheapest_location,
    min(cost) AS lowest_price,
    max(cost) AS highest_price,
    count(*) AS location_count
FROM @measure_prices
WHERE purchase_model = 'on_demand_cost'
GROUP BY ALL
