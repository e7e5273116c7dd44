-- Every rate ever delivered, with its last price and the runs that listed it.
SELECT
    meterid, type, reservationterm, tierminimumunits, currencycode,
    last(price ORDER BY run_ts) AS unitprice,
    min(run_ts) AS first_run,
    max(run_ts) AS last_run,
    count(*) AS run_count,
    max(run_ts) = (SELECT max(run_ts) FROM deliveries) AS is_active
FROM @delivered_prices
GROUP BY meterid, type, reservationterm, tierminimumunits, currencycode
