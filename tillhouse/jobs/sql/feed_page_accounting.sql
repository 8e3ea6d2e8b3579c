SELECT pull_id, count(*) AS responses,
    count(*) FILTER (reason IN ('http_error', 'bad_body')) AS bad_responses,
    count(*) FILTER (reason IS NULL) AS pages_read,
    coalesce(sum(len(list_filter(json_type(page, '$.data[*]'), lambda kind: kind = 'OBJECT')))
        FILTER (reason IS NULL), 0)::BIGINT AS record_count,
    arg_max(try_cast(page ->> 'total_records' AS BIGINT), page_no)
        FILTER (reason IS NULL AND json_type(page, '$.total_records') IN ('BIGINT', 'UBIGINT')) AS reported_total,
    coalesce(max(page_no) FILTER (reason IS NULL), 0) - pages_read AS missing_pages,
    count(*) FILTER (reason IS NULL AND NOT has_next) > 0 AS finished,
    finished AND missing_pages = 0 AND coalesce(reported_total = record_count, true) AS complete
FROM feed_verdicts
GROUP BY pull_id
