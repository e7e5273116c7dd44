-- The offers and systems of each run with several on-demand prices.
SELECT
    run_ts, armskuname, armregionname, os,
    count(*) AS item_count,
    count(DISTINCT unitprice) AS price_count,
    count(DISTINCT currencycode) AS currency_count,
    min(unitprice) AS lowest_price,
    max(unitprice) AS highest_price
FROM price_items
JOIN @rate_classification USING (item_id)
WHERE is_on_demand AND os IS NOT NULL AND unitprice IS NOT NULL
    AND armskuname <> '' AND armregionname <> ''
GROUP BY ALL
HAVING lowest_price < highest_price
