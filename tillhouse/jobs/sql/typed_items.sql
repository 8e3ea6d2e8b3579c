-- Every raw item row, typed.
-- place_in_load and place_overall are 1 for the key's winning row of a load and of all loads.
SELECT
    item_id,
    order_id,
    customer_id,
    product_id,
    CASE WHEN regexp_full_match(sold, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
             AND sold NOT LIKE '0000%'
        THEN try_cast(CASE WHEN length(sold) = 10 THEN sold || ' 00:00:00Z'
                           WHEN regexp_matches(sold, '(Z|[+-]\d\d:\d\d)$') THEN sold
                           ELSE sold || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS item_ts,
    quantity,
    CASE WHEN regexp_full_match(paid, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(paid AS DECIMAL(18, 6)) END AS unit_price,
    ingestion_date,
    raw,
    row_number() OVER (PARTITION BY item_id, ingestion_date ORDER BY
        raw.order_id DESC NULLS LAST, raw.customer_id DESC NULLS LAST, raw.product_id DESC NULLS LAST,
        raw.item_ts DESC NULLS LAST, raw.quantity DESC NULLS LAST, raw.unit_price DESC NULLS LAST
    ) AS place_in_load,
    CASE WHEN ingestion_date = max(ingestion_date) OVER (PARTITION BY item_id)
        THEN place_in_load END AS place_overall
FROM (
    SELECT *, raw_order_items AS raw,
        regexp_replace(item_ts, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS sold,
        regexp_replace(unit_price, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS paid
    FROM raw_order_items
)
