-- Normalised customer master, repeats kept.
SELECT
    md5(coalesce(customer_id, 'NULL'))            AS customer_sk,
    trim(customer_id)                             AS customer_id,
    trim(customer_name)                           AS customer_name,
    lower(trim(customer_email))                   AS customer_email,
    lower(trim(status))                           AS status,
    CASE WHEN status IS NULL THEN NULL ELSE lower(trim(status)) = 'active' END AS is_active,
    TRY_CAST(start_date AS DATE)                  AS valid_from,
    TRY_CAST(end_date AS DATE)                    AS valid_to,
    TIMESTAMP '2025-01-06 06:00:00'               AS load_ts
FROM raw_customers
WHERE customer_id IS NOT NULL
