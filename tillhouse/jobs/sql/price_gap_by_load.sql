WITH catalogues AS (
    SELECT day.ingestion_date, category, list_price
    FROM (SELECT DISTINCT ingestion_date FROM stg_competitor_prices) day
    JOIN typed_products seen ON seen.ingestion_date <= day.ingestion_date
    WHERE product_id IS NOT NULL AND place_in_load = 1
    QUALIFY seen.ingestion_date = max(seen.ingestion_date) OVER (PARTITION BY day.ingestion_date, product_id)
)
SELECT ingestion_date, category, internal_avg_price, competitor_avg_price,
    round(100 * (internal_avg_price - competitor_avg_price) / nullif(competitor_avg_price, 0), 2) AS gap_percent,
    coalesce(offers, 0) AS offers
FROM (SELECT ingestion_date, category, avg(list_price) AS internal_avg_price FROM catalogues GROUP BY ALL)
FULL JOIN (
    SELECT ingestion_date, category, avg(price) AS competitor_avg_price, count(*) AS offers
    FROM stg_competitor_prices GROUP BY ALL
) USING (ingestion_date, category)
WHERE category IS NOT NULL
