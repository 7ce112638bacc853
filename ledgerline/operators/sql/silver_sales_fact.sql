-- Typed, keyed and flagged sales rows; exact decimal arithmetic throughout.
SELECT
    md5(coalesce(order_id, 'NULL'))                                   AS order_sk,
    md5(coalesce(customer_id, 'NULL'))                                AS customer_sk,
    md5(coalesce(product_id, 'NULL'))                                 AS product_sk,
    trim(order_id)                                                    AS order_id,
    trim(product_id)                                                  AS product_id,
    trim(customer_id)                                                 AS customer_id,
    d                                                                 AS order_date,
    CAST(date_trunc('month', d) AS DATE)                              AS order_month,
    CAST(date_trunc('quarter', d) AS DATE)                            AS order_quarter,
    CAST(year(d) AS INTEGER)                                          AS order_year,
    CAST(month(d) AS INTEGER)                                         AS order_month_num,
    CAST(quarter(d) AS INTEGER)                                       AS order_quarter_num,
    CAST(dayofweek(d) AS INTEGER)                                     AS order_day_of_week,
    CAST(dayofyear(d) AS INTEGER)                                     AS order_day_of_year,
    TRY_CAST(created_at AS TIMESTAMP)                                 AS created_at,
    amt                                                               AS order_amount,
    qty                                                               AS order_quantity,
    CAST(coalesce(disc, 0) AS DECIMAL(8,4))                           AS discount_applied,
    CAST(coalesce(ship, 0) AS DECIMAL(18,2))                          AS shipping_cost,
    disc IS NULL                                                      AS discount_was_null,
    ship IS NULL                                                      AS shipping_was_null,
    lower(trim(payment_method))                                       AS payment_method,
    CAST(round(amt * (1 - coalesce(disc, 0)), 2) AS DECIMAL(18,2))    AS net_order_amount,
    CAST(round(amt * coalesce(disc, 0), 2) AS DECIMAL(18,2))          AS discount_amount,
    CASE WHEN qty IS NULL OR qty = 0 THEN NULL
         ELSE CAST(sign(amt) * sign(qty)
                   * ((2 * abs(CAST(amt * 100 AS HUGEINT)) * 10000 + abs(qty)) // (2 * abs(qty))) AS DECIMAL(38,0))
              * CAST(0.000001 AS DECIMAL(7,6)) END                    AS unit_price,
    coalesce(qty, 0) = 0                                              AS is_zero_quantity,
    coalesce(disc, 0) > 0.30                                          AS is_high_discount,
    coalesce(ship, 0) > 0.10 * amt                                    AS is_high_shipping,
    TIMESTAMP '2025-01-06 06:00:00'                                   AS load_ts
FROM (
    SELECT *,
        TRY_CAST(order_date AS DATE)                 AS d,
        TRY_CAST(order_amount AS DECIMAL(18,2))      AS amt,
        TRY_CAST(order_quantity AS BIGINT)           AS qty,
        TRY_CAST(discount_applied AS DECIMAL(8,4))   AS disc,
        TRY_CAST(shipping_cost AS DECIMAL(18,2))     AS ship
    FROM raw_sales_fact
) s
WHERE order_id IS NOT NULL
