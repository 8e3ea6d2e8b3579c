WITH sightings AS (
    SELECT store, product_name, ingestion_date, min(price) AS price,
        min(stock_status) FILTER (stock_status IN ('em_estoque', 'indisponivel')) AS stock_status
    FROM stg_competitor_prices WHERE store IS NOT NULL AND product_name != '' GROUP BY ALL
)
SELECT now.*, prior.ingestion_date AS previous_date, prior.price AS previous_price,
    prior.stock_status AS previous_stock_status, now.price / nullif(prior.price, 0) AS price_ratio
FROM sightings now
ASOF JOIN sightings prior
    ON now.store = prior.store AND now.product_name = prior.product_name
    AND now.ingestion_date > prior.ingestion_date
WHERE now.price != prior.price OR now.stock_status != prior.stock_status
