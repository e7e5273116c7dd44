-- Each positive measure of each offer in each snapshot, by system and purchase model.
SELECT
    run_timestamp, name, location,
    split_part(measure_name, '_', 1) AS os,
    measure_name[length(os) + 2:] AS purchase_model,
    cost
FROM @offers
UNPIVOT (cost FOR measure_name IN (COLUMNS('^(linux|windows)_')))
WHERE cost > 0
