SELECT sale_date, category, segment, count(DISTINCT product_id) AS distinct_products,
    count(*) AS items_sold, sum(quantity)::BIGINT AS units_sold,
    round(sum(amount), 2)::DECIMAL(38, 2) AS revenue,
    -- Whole numbers throughout, because DuckDB divides decimals as doubles.
    (sign(sum(amount)) * sign(units_sold) * (
        ((abs(sum(amount)) * 1000000)::HUGEINT + 5000 * abs(units_sold)::HUGEINT)
        // nullif(10000 * abs(units_sold)::HUGEINT, 0)
    ))::DECIMAL(36, 0) * 0.01 AS revenue_per_unit
FROM (
    SELECT i.* REPLACE (coalesce(CASE WHEN item_ts IS NULL THEN i.segment END, h.segment,
                                 earliest.segment, 'nao_informado') AS segment)
    FROM labelled_items i
    LEFT JOIN customer_history h ON i.customer_id = h.customer_id
        AND h.valid_from <= item_ts AND item_ts < coalesce(h.valid_to, 'infinity')
    LEFT JOIN (SELECT customer_id, arg_min(segment, valid_from) AS segment FROM customer_history GROUP BY 1) earliest
        ON i.customer_id = earliest.customer_id
)
GROUP BY sale_date, category, segment
