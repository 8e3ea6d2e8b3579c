SELECT sale_date, category, segment, count(DISTINCT product_id) AS distinct_products,
    count(*) AS items_sold, sum(quantity)::BIGINT AS units_sold,
    round(sum(amount), 2)::DECIMAL(38, 2) AS revenue,
    -- Whole numbers throughout, because DuckDB divides decimals as doubles.
    (sign(sum(amount)) * sign(units_sold) * (
        ((abs(sum(amount)) * 1000000)::HUGEINT + 5000 * abs(units_sold)::HUGEINT)
        // nullif(10000 * abs(units_sold)::HUGEINT, 0)
    ))::DECIMAL(36, 0) * 0.01 AS revenue_per_unit
FROM labelled_items
GROUP BY sale_date, category, segment
