-- The sales fact over the item loads up to the end of May.
SELECT sale_date, category, segment, count(DISTINCT product_id) AS distinct_products,
    count(*) AS items_sold, sum(quantity)::BIGINT AS units_sold,
    round(sum(amount), 2)::DECIMAL(38, 2) AS revenue,
    -- Whole numbers throughout, because DuckDB divides decimals as doubles.
    (sign(sum(amount)) * sign(units_sold) * (
        ((abs(sum(amount)) * 1000000)::HUGEINT + 5000 * abs(units_sold)::HUGEINT)
        // nullif(10000 * abs(units_sold)::HUGEINT, 0)
    ))::DECIMAL(36, 0) * 0.01 AS revenue_per_unit
FROM (
    SELECT i.*, item_ts::DATE AS sale_date, coalesce(p.category, 'sem_categoria') AS category,
        coalesce(c.segment, 'nao_informado') AS segment, quantity::DECIMAL(20, 0) * unit_price AS amount
    FROM items_until_may i
    LEFT JOIN dim_products p ON i.product_id = p.product_id
    LEFT JOIN dim_customers c ON i.customer_id = c.customer_id
)
GROUP BY sale_date, category, segment
