-- The rates added, removed or repriced from each announced run to the next.
WITH runs AS (
    SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS previous_run
    FROM deliveries
    GROUP BY run_ts
    QUALIFY previous_run IS NOT NULL
), prices AS (
    SELECT
        run_ts AS listed_in,
        struct_pack(meterid, type, reservationterm, tierminimumunits, currencycode) AS rate,
        price
    FROM @delivered_prices
)
SELECT
    run_ts,
    unnest(rate),
    previous_run,
    CASE
        WHEN earlier.listed_in IS NULL THEN 'added'
        WHEN later.listed_in IS NULL THEN 'removed'
        WHEN earlier.price IS DISTINCT FROM later.price THEN 'repriced'
    END AS change_kind,
    earlier.price AS old_price,
    later.price AS new_price
FROM (FROM runs JOIN prices ON listed_in = previous_run) AS earlier
FULL JOIN (FROM runs JOIN prices ON listed_in = run_ts) AS later USING (run_ts, previous_run, rate)
WHERE change_kind IS NOT NULL
