-- The price list of each run by family, service and region, with subtotals.
SELECT
    run_ts,
    (3 - grouping(servicefamily) - grouping(servicename) - grouping(armregionname))::int
        AS detail_level,
    servicefamily, servicename, armregionname,
    count(*) AS item_count,
    count(DISTINCT meterid) AS meter_count,
    count(DISTINCT productid) AS product_count,
    min(unitprice) AS lowest_price,
    max(unitprice) AS highest_price
FROM price_items
WHERE type = 'Consumption' AND currencycode = 'USD'
GROUP BY run_ts, ROLLUP (servicefamily, servicename, armregionname)
