-- Savings plan prices by term, and whether each is out of its usual place.
SELECT
    item_id,
    max(plan.unitprice) FILTER (plan.term = '1 Year') AS price_1_year,
    max(plan.unitprice) FILTER (plan.term = '3 Years') AS price_3_years,
    price_1_year IS NOT NULL AND bool_or(place = 2 AND plan.term = '1 Year') IS NOT TRUE
        AS missed_1_year,
    price_3_years IS NOT NULL AND bool_or(place = 1 AND plan.term = '3 Years') IS NOT TRUE
        AS missed_3_years
FROM (
    SELECT item_id, unnest(savingsplan) AS plan, generate_subscripts(savingsplan, 1) AS place
    FROM price_items
)
GROUP BY item_id
