SELECT tax_id, count(DISTINCT customer_id) AS customer_count
FROM stg_customers
WHERE tax_id IS NOT NULL
GROUP BY tax_id
HAVING customer_count > 1
