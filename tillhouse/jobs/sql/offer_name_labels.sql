-- Each scraped name with its usual category, and whether it is held out of training.
WITH votes AS (
    SELECT product_name,
        nullif(regexp_replace(category, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS category,
        count(*) AS votes
    FROM raw_competitor_prices WHERE product_name != '' GROUP BY 1, 2
)
SELECT product_name,
    first(category ORDER BY votes DESC, category) FILTER (category IS NOT NULL) AS known_category,
    length(product_name) % 5 = 0 AS held_out
FROM votes
GROUP BY product_name
