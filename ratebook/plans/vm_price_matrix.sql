-- The price matrix of every archived run.
WITH records AS (FROM sku_records), rates AS @normalize_rates
FROM @price_matrix
