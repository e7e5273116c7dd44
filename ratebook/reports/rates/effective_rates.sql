-- The item in force for each rate on the day of each run.
WITH dated AS (
    SELECT
        *,
        try_strptime(regexp_extract(effectivestartdate, '^\d{4}-\d\d-\d\d'), '%Y-%m-%d')::date
            AS start_date,
        start_date <= run_ts::date AS has_started
    FROM price_items
    WHERE meterid IS NOT NULL AND start_date IS NOT NULL
)
SELECT
    run_ts, meterid, type, reservationterm, tierminimumunits, currencycode,
    item_id, start_date, unitprice,
    min(start_date) FILTER (NOT has_started) OVER rate AS next_start_date
FROM dated
WINDOW rate AS (PARTITION BY run_ts, meterid, type, reservationterm, tierminimumunits, currencycode)
QUALIFY has_started
    AND row_number() OVER (rate ORDER BY has_started DESC, start_date DESC, item_id DESC) = 1
