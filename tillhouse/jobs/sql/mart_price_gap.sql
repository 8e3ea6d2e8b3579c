SELECT category, internal_avg_price, competitor_avg_price,
    round(100 * (internal_avg_price - competitor_avg_price) / nullif(competitor_avg_price, 0), 2) AS gap_percent
FROM (SELECT category, avg(list_price) AS internal_avg_price FROM dim_products GROUP BY 1)
FULL JOIN (SELECT category, avg(price) AS competitor_avg_price FROM stg_competitor_prices GROUP BY 1)
    USING (category)
WHERE category IS NOT NULL
