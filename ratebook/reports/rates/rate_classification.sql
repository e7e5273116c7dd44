-- The operating system and purchase models of each price item.
SELECT
    item_id,
    CASE regexp_extract(productname, '(Series|Basic|Windows)$')
        WHEN 'Windows' THEN 'windows' WHEN 'Series' THEN 'linux' WHEN 'Basic' THEN 'linux'
    END AS os,
    (len(regexp_extract_all(skuname, '[[:space:]]+')) + 1)::int AS token_count,
    (type = 'Consumption' AND token_count <= if(suffix(skuname, 'Spot'), 1, 2)) IS TRUE
        AS is_on_demand,
    (type = 'Consumption' AND (suffix(skuname, 'Spot') OR token_count = 3)) IS TRUE AS is_spot,
    (type = 'Consumption' AND savingsplan[2].term = '1 Year') IS TRUE AS is_savings_1y,
    (type = 'Consumption' AND savingsplan[1].term = '3 Years') IS TRUE AS is_savings_3y,
    (type = 'Reservation' AND reservationterm = '1 Year') IS TRUE AS is_reserved_1y,
    (type = 'Reservation' AND reservationterm = '3 Years') IS TRUE AS is_reserved_3y
FROM price_items
