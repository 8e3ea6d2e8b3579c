-- Each customer with items, their known segment, and whether they are held out of training.
SELECT customer_id, count(*) AS item_count, nullif(segment, 'nao_informado') AS known_segment,
    customer_id % 5 = 0 AS held_out
FROM stg_customers JOIN stg_order_items USING (customer_id)
GROUP BY customer_id, segment
