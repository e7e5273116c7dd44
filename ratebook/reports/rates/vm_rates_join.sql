-- Every pair of a VM record and one of its price items, with the price per hour.
WITH records AS (
    FROM sku_records
    WHERE resourcetype = 'virtualMachines' AND subscriptionid = 'sub-a' AND name <> 'null'
), items AS (
    SELECT
        item_id, run_ts, armskuname AS name, armregionname AS location, type,
        replace(unitprice::text, '.', '')::hugeint AS ticks,
        CASE
            WHEN type IS DISTINCT FROM 'Reservation' THEN 1
            WHEN reservationterm = '1 Year' THEN 8760
            WHEN reservationterm = '3 Years' THEN 26280
        END AS hours
    FROM price_items
)
SELECT
    record_id, item_id, run_ts, name, location, type,
    (
        (sign(ticks) * ((2 * abs(ticks) + hours) // (2 * hours)))::decimal(24) * 0.0000000001
    )::decimal(24, 10) AS hourly_price
FROM @listings
JOIN items USING (run_ts, name, location)
