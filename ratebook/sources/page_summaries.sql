-- Each landed page with whether it is a JSON object, its number of items and its link.
SELECT
    * EXCLUDE (document),
    coalesce(json_type(document) = 'OBJECT', false) AS is_readable,
    coalesce(json_array_length(document, '$.Items'), 0)::int AS item_count,
    if(
        json_type(document, '$.NextPageLink') = 'VARCHAR',
        nullif(document ->> '$.NextPageLink', ''),
        NULL
    ) AS next_link
FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM price_pages)
