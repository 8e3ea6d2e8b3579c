SELECT now.valid_from::DATE AS change_date, prior.segment AS from_segment, now.segment AS to_segment,
    count(*) AS customers,
    count(*) FILTER (EXISTS (
        FROM customer_history past
        WHERE past.customer_id = now.customer_id AND past.valid_from < now.valid_from AND past.segment = now.segment
    )) AS returning_customers
FROM customer_history now
JOIN customer_history prior ON now.customer_id = prior.customer_id AND now.valid_from = prior.valid_to
WHERE now.segment != prior.segment
GROUP BY 1, 2, 3
