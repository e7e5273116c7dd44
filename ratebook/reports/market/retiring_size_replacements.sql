-- The cheapest lasting size that can replace each retiring one, found by comparing each with all.
WITH records AS (
    FROM sku_records WHERE resourcetype = 'virtualMachines'
), retirements AS (
    SELECT
        name, min(try_strptime(trim(text, ' '), ['%Y-%m-%d', '%m/%d/%Y']))::date AS retirement_date
    FROM records
    JOIN @capability_entries USING (record_id)
    WHERE capability = 'RetirementDateUtc'
        AND regexp_full_match(text, ' *(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}) *')
    GROUP BY name
), latest AS (
    FROM @buyable_offers
    LEFT JOIN retirements USING (name)
    WHERE run_timestamp = (SELECT max(run_timestamp) FROM vm_pricing_history)
)
SELECT
    own.name, own.location, own.retirement_date, own.price,
    first(other.name ORDER BY other.price, other.name) AS replacement_name,
    min(other.price) AS replacement_price
FROM latest AS own
LEFT JOIN (FROM latest WHERE retirement_date IS NULL) AS other
    ON other.location = own.location
    AND other.vcpus >= own.vcpus
    AND other.instance_memory >= own.instance_memory
    AND other.gpus >= own.gpus
WHERE own.retirement_date IS NOT NULL
GROUP BY ALL
