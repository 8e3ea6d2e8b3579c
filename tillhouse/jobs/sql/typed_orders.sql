-- Every raw order row, cleaned and typed.
-- place_in_load and place_overall are 1 for the key's winning row of a load and of all loads.
SELECT
    order_id,
    customer_id,
    product_id,
    quantity,
    try_cast(regexp_replace(unit_price, '[^0-9.]', '', 'g') AS DECIMAL(18, 6)) AS unit_price,
    lower(nullif(regexp_replace(status, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')) AS status,
    CASE WHEN regexp_full_match(placed, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
             AND placed NOT LIKE '0000%'
        THEN try_cast(CASE WHEN length(placed) = 10 THEN placed || ' 00:00:00Z'
                           WHEN regexp_matches(placed, '(Z|[+-]\d\d:\d\d)$') THEN placed
                           ELSE placed || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS order_ts,
    CASE WHEN regexp_full_match(updated, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
             AND updated NOT LIKE '0000%'
        THEN try_cast(CASE WHEN length(updated) = 10 THEN updated || ' 00:00:00Z'
                           WHEN regexp_matches(updated, '(Z|[+-]\d\d:\d\d)$') THEN updated
                           ELSE updated || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS updated_at,
    ingestion_date,
    raw,
    row_number() OVER (PARTITION BY order_id, ingestion_date ORDER BY
        raw.updated_at DESC NULLS LAST, raw.customer_id DESC NULLS LAST, raw.product_id DESC NULLS LAST,
        raw.quantity DESC NULLS LAST, raw.unit_price DESC NULLS LAST, raw.status DESC NULLS LAST,
        raw.order_ts DESC NULLS LAST
    ) AS place_in_load,
    CASE WHEN ingestion_date = max(ingestion_date) OVER (PARTITION BY order_id)
        THEN place_in_load END AS place_overall
FROM (
    SELECT *, raw_orders AS raw,
        regexp_replace(order_ts, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS placed,
        regexp_replace(updated_at, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS updated
    FROM raw_orders
)
