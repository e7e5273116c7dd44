-- Each price version once.
SELECT DISTINCT
    meterid, type, reservationterm, tierminimumunits, currencycode, effectivestartdate, unitprice
FROM price_items
WHERE meterid IS NOT NULL
