-- Trimmed, keyed product master.
SELECT
    md5(coalesce(product_id, 'NULL'))             AS product_sk,
    trim(product_id)                              AS product_id,
    trim(product_category_id)                     AS product_category_id,
    trim(product_name)                            AS product_name,
    TIMESTAMP '2025-01-06 06:00:00'               AS load_ts
FROM raw_products
WHERE product_id IS NOT NULL
