-- The highest price of each rate in each run that a manifest announced.
SELECT
    run_ts, meterid, type, reservationterm, tierminimumunits, currencycode, max(unitprice) AS price
FROM price_items
WHERE meterid IS NOT NULL AND run_ts IN (SELECT run_ts FROM deliveries)
GROUP BY ALL
