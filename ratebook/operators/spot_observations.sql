-- Each offer's positive Linux spot prices.
SELECT name, location, run_timestamp, linux_spot_cost AS spot_price
FROM @offers
WHERE linux_spot_cost > 0
