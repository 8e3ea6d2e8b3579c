SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
FROM (
    SELECT customer_id, customer_name, tax_id, email, city, state_code, signup_date, segment,
        as_of_date + INTERVAL 9 HOUR AS valid_from
    FROM customers_as_of
    QUALIFY (customer_name, email, city, state_code, segment) IS DISTINCT FROM
        lag((customer_name, email, city, state_code, segment)) OVER (PARTITION BY customer_id ORDER BY as_of_date)
)
