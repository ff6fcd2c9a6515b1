-- Every element of every readable response, and whether it and all before it are usable.
WITH arrays AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS items
    FROM price_api_responses
), elements AS (
    SELECT response_id, area, fetched_at, generate_subscripts(items, 1) AS item_no, unnest(items) AS item
    FROM arrays
), amounts AS (
    SELECT *, list_transform([item -> '$.price', item -> '$.volume'], lambda v: CASE
               WHEN v IS NULL THEN 0
               WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (v ->> '$')::DOUBLE
               WHEN json_type(v) = 'VARCHAR' AND regexp_full_match(v ->> '$', '-?\d+(\.\d+)?')
                   THEN (v ->> '$')::DOUBLE
           END) AS amounts
    FROM elements
)
SELECT response_id, area, fetched_at, item_no, amounts[1] AS price, amounts[2] AS volume,
       bool_and(coalesce(json_type(item) = 'OBJECT', false) AND list_count(amounts) = 2)
           OVER (PARTITION BY response_id ORDER BY item_no) AS accepted
FROM amounts
