-- Versions of each order in the change log, numbered in order of arrival.
WITH typed AS (
    SELECT
        md5(order_id)                                                           AS order_sk,
        trim(order_id)                                                          AS order_id,
        trim(product_id)                                                        AS product_id,
        trim(customer_id)                                                       AS customer_id,
        TRY_CAST(order_date AS DATE)                                            AS order_date,
        TRY_CAST(order_amount AS DECIMAL(18,2))                                 AS order_amount,
        TRY_CAST(order_quantity AS BIGINT)                                      AS order_quantity,
        lower(trim(payment_method))                                             AS payment_method,
        CAST(coalesce(TRY_CAST(discount_applied AS DECIMAL(8,4)), 0) AS DECIMAL(8,4)) AS discount_applied,
        CAST(coalesce(TRY_CAST(shipping_cost AS DECIMAL(18,2)), 0) AS DECIMAL(18,2))  AS shipping_cost,
        arrival_seq
    FROM sales_change_log
    WHERE order_id IS NOT NULL
), stated AS (
    SELECT *, {'a': product_id, 'b': customer_id, 'c': order_date, 'd': order_amount, 'e': order_quantity,
               'f': payment_method, 'g': discount_applied, 'h': shipping_cost} AS state
    FROM typed
), compared AS (
    SELECT *, lag(state) OVER o AS before, row_number() OVER o = 1 AS is_first
    FROM stated
    WINDOW o AS (PARTITION BY order_sk ORDER BY arrival_seq)
), starts AS (
    SELECT * FROM compared WHERE is_first OR state IS DISTINCT FROM before
)
SELECT
    order_sk,
    row_number() OVER o                     AS version,
    order_id, product_id, customer_id, order_date, order_amount, order_quantity, payment_method,
    discount_applied, shipping_cost,
    arrival_seq                             AS valid_from_seq,
    lead(arrival_seq) OVER o                AS valid_to_seq,
    lead(arrival_seq) OVER o IS NULL        AS is_current
FROM starts
WINDOW o AS (PARTITION BY order_sk ORDER BY arrival_seq)
