-- uses: price_elements
WITH counted AS (
    SELECT r.* EXCLUDE (body),
           CASE WHEN json_valid(body) THEN
               CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data') END
           END::INT AS elements,
           (SELECT count(*) FROM price_elements e WHERE e.response_id = r.response_id AND accepted)::INT
               AS accepted
    FROM price_api_responses r
)
SELECT *, if(elements IS NULL, 'unreadable', 'ended_early') AS problem
FROM counted
WHERE elements IS NULL OR accepted < elements
