-- Every field that keeps an archived record from being loaded.
WITH records AS (FROM sku_records)
FROM @record_faults
