SELECT * EXCLUDE (valid_from, valid_to), valid_from AS valid_since
FROM customer_history
WHERE valid_to IS NULL
