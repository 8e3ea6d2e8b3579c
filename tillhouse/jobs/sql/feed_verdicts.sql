-- Every feed response with the reason why it isn't read, null if it is.
WITH parsed AS (
    -- json_valid also lets NaN, Infinity and trailing commas through, which JSON doesn't have.
    SELECT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
            regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]')
        THEN if(json_type(body) = 'OBJECT', body, NULL) END AS page
    FROM order_feed_pages
), placed AS (
    SELECT *, coalesce((page -> 'has_next')::VARCHAR = 'true', false) AS has_next,
        response_id = min(response_id) FILTER (http_status = 200 AND page IS NOT NULL)
            OVER (PARTITION BY pull_id, page_no) AS counted
    FROM parsed
)
SELECT *, CASE WHEN http_status != 200 THEN 'http_error'
               WHEN page IS NULL THEN 'bad_body'
               WHEN NOT counted THEN 'repeat'
               WHEN page_no > min(page_no) FILTER (counted AND NOT has_next) OVER (PARTITION BY pull_id)
                   THEN 'past_end' END AS reason
FROM placed
