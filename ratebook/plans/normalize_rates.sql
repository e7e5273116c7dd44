-- The typed rates of every run, from the archived items that can be loaded.
SELECT * EXCLUDE (start_day) REPLACE (start_day AS effective_start_date)
FROM (
    SELECT
        *,
        try_strptime(regexp_extract(effective_start_date, '^\d{4}-\d\d-\d\d'), '%Y-%m-%d')
            AS start_day
    FROM @item_fields
)
ANTI JOIN @length_check USING (item_id)
WHERE start_day IS NOT NULL OR effective_start_date IS NULL
