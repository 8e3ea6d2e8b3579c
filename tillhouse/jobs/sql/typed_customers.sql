-- Every raw customer row, cleaned and typed.
-- place_in_load and place_overall are 1 for the key's winning row of a load and of all loads.
SELECT
    customer_id,
    nullif(regexp_replace(customer_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS customer_name,
    nullif(regexp_replace(tax_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS tax_id,
    lower(nullif(regexp_replace(email, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')) AS email,
    nullif(regexp_replace(city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS city,
    upper(nullif(regexp_replace(state_code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')) AS state_code,
    CASE WHEN regexp_full_match(signup_text, '\d{4}-\d\d-\d\d') AND signup_text NOT LIKE '0000%'
        THEN try_cast(signup_text AS DATE) END AS signup_date,
    coalesce(nullif(regexp_replace(segment, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''), 'nao_informado') AS segment,
    ingestion_date,
    raw,
    row_number() OVER (PARTITION BY customer_id, ingestion_date ORDER BY
        raw.signup_date DESC NULLS LAST, raw.customer_name DESC NULLS LAST, raw.tax_id DESC NULLS LAST,
        raw.email DESC NULLS LAST, raw.city DESC NULLS LAST, raw.state_code DESC NULLS LAST,
        raw.segment DESC NULLS LAST
    ) AS place_in_load,
    CASE WHEN ingestion_date = max(ingestion_date) OVER (PARTITION BY customer_id)
        THEN place_in_load END AS place_overall
FROM (
    SELECT *, raw_customers AS raw,
        regexp_replace(signup_date, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS signup_text
    FROM raw_customers
)
