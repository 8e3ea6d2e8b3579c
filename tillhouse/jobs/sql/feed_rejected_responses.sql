SELECT response_id, pull_id, page_no, reason,
    bool_or(reason IS NULL) OVER (PARTITION BY pull_id, page_no) AS recovered
FROM feed_verdicts
QUALIFY reason IS NOT NULL
