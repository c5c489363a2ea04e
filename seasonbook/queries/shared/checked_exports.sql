-- Each export once, with its verdict and, if it is valid, its elements.
SELECT *, CASE WHEN verdict IN ('ok', 'empty') THEN json_extract(body, '$[*]') END AS elements
FROM (
    SELECT DISTINCT *,
        CASE
            WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) <> 'ARRAY' THEN 'wrong_shape'
            WHEN json_array_length(body) = 0 THEN 'empty'
            WHEN list_distinct(json_type(body, '$[*]')) <> ['OBJECT'] THEN 'wrong_shape'
            ELSE 'ok'
        END AS verdict
    FROM activity_exports
)
