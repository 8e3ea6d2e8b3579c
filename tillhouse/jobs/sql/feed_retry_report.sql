WITH attempted AS (
    SELECT * FROM feed_verdicts
    QUALIFY count(*) FILTER (http_status = 200 AND page IS NOT NULL) OVER (
        PARTITION BY pull_id, page_no ORDER BY response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
), requested AS (
    SELECT pull_id, count(*) AS attempts,
        count(*) FILTER (http_status = 429) AS limited,
        count(*) FILTER (http_status // 100 = 5) AS failed,
        min(epoch_us(fetched_at)) FILTER (http_status = 200 AND page IS NOT NULL)
            - min(epoch_us(fetched_at)) AS waited
    FROM attempted
    GROUP BY pull_id, page_no
)
SELECT pull_id,
    sum(attempts)::BIGINT AS requests,
    sum(limited)::BIGINT AS rate_limited,
    sum(failed)::BIGINT AS server_errors,
    count(*) FILTER (attempts > 1) AS retried_pages,
    count(*) - count(waited) AS lost_pages,
    max(attempts) AS most_attempts,
    coalesce(sum(waited), 0) / 1000000 AS waited_seconds
FROM requested
GROUP BY pull_id
