-- The relation `records`, with the only string of `locations` as `location`, else null.
SELECT
    * EXCLUDE (list),
    if(len(list) = 1 AND json_type(list[1]) = 'VARCHAR', list[1] ->> '$', NULL) AS location
FROM (
    SELECT *, json_extract(if(json_valid(locations), locations, NULL), '$[*]') AS list FROM records
)
