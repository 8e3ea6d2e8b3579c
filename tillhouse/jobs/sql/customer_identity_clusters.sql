WITH RECURSIVE links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM stg_customers a JOIN stg_customers b USING (tax_id)
    UNION
    SELECT a.customer_id, b.customer_id FROM stg_customers a JOIN stg_customers b USING (email)
), reached AS (
    SELECT customer_id, customer_id AS member FROM stg_customers
    UNION
    SELECT customer_id, other FROM reached JOIN links ON member = one
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY customer_id
