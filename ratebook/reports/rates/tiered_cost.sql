-- The cost of three quantities on each meter with several tiers.
WITH tiers AS (
    SELECT
        run_ts,
        meterid,
        tierminimumunits AS tier_start,
        lead(tierminimumunits) OVER (meter ORDER BY tierminimumunits) AS tier_end,
        max(unitprice)::double AS price
    FROM price_items
    WHERE type = 'Consumption' AND currencycode = 'USD'
        AND meterid IS NOT NULL AND unitprice IS NOT NULL AND tierminimumunits >= 0
    GROUP BY run_ts, meterid, tierminimumunits
    WINDOW meter AS (PARTITION BY run_ts, meterid)
    QUALIFY count(*) OVER meter > 1
)
SELECT
    run_ts,
    meterid,
    quantity,
    (count(*) FILTER (tier_start < quantity))::int AS tiers_used,
    sum(if(tier_start < quantity, price * (least(quantity, tier_end) - tier_start), 0)) AS total_cost
FROM (SELECT *, unnest([100, 10000, 1000000])::bigint AS quantity FROM tiers)
GROUP BY ALL
