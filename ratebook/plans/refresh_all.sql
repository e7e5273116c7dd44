-- The price matrix of the landed run.
WITH records AS @landed_records, rates AS @load_rates
FROM @price_matrix
