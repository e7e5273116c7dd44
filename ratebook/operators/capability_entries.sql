-- The entries of every well-formed capability array of the relation `records`.
SELECT record_id, entry ->> 'name' AS capability, entry ->> 'value' AS text
FROM (
    SELECT
        record_id,
        unnest(json_extract(if(json_valid(capabilities), capabilities, NULL), '$[*]')) AS entry
    FROM records
)
