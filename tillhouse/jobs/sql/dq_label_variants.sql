WITH spellings AS (
    SELECT column_name, spelling, count(*) AS row_count
    FROM (
        SELECT 'category' AS column_name, category AS spelling FROM stg_products
        UNION ALL SELECT 'category', category FROM stg_competitor_prices
        UNION ALL SELECT 'segment', segment FROM stg_customers
    )
    WHERE spelling IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    first_value(spelling) OVER alike AS usual_spelling,
    first_value(row_count) OVER alike AS usual_row_count
FROM spellings
WINDOW alike AS (
    PARTITION BY column_name, lower(strip_accents(spelling)) ORDER BY row_count DESC, spelling
)
QUALIFY spelling != usual_spelling
