-- Per record of the relation `records` and capability name, its value read as each type.
SELECT
    record_id,
    capability,
    occurrences,
    text AS as_string,
    if(regexp_full_match(bare, '[+-]?[0-9]+'), try_cast(bare AS int), NULL) AS as_int,
    if(
        regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
        try_cast(bare AS decimal(24, 10)),
        NULL
    ) AS as_decimal,
    CASE
        WHEN bare = '' THEN NULL
        WHEN bare IN ('1', 'on') OR prefix('true', bare) OR prefix('yes', bare) THEN true
        WHEN bare IN ('0', 'of', 'off') OR prefix('false', bare) OR prefix('no', bare) THEN false
    END AS as_boolean,
    CASE
        WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN try_strptime(bare, '%Y-%m-%d')
        WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4}') THEN try_strptime(bare, '%m/%d/%Y')
    END::date AS as_date
FROM (
    SELECT
        record_id,
        capability,
        count(*) AS occurrences,
        nullif(max(text), 'null') AS text,
        lower(trim(max(text), ' ')) AS bare
    FROM @capability_entries
    GROUP BY record_id, capability
)
