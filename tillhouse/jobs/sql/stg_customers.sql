SELECT customer_id, customer_name, tax_id, email, city, state_code, signup_date, segment
FROM typed_customers
WHERE customer_id IS NOT NULL AND place_overall = 1
