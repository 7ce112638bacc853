-- Products at their reorder point with the units sold in 90 days and the days their stock lasts.
WITH sold AS (
    SELECT product_sk, sum(order_quantity) AS units FROM silver_sales_fact
    WHERE order_date BETWEEN DATE '2024-10-09' AND DATE '2025-01-06' GROUP BY product_sk
)
SELECT
    c.product_sk, c.product_id, c.category_name, c.supplier_id, c.stock_level, c.reorder_point,
    CAST(coalesce(units, 0) AS BIGINT)                        AS units_sold,
    CASE WHEN units > 0 THEN
        CAST(sign(stock_level) * ((2 * abs(CAST(stock_level AS HUGEINT)) * 900 + CAST(units AS HUGEINT)) // (2 * CAST(units AS HUGEINT))) AS DECIMAL(38,0))
        * CAST(0.1 AS DECIMAL(2,1)) END                       AS days_of_stock
FROM silver_product_category c LEFT JOIN sold s ON c.product_sk = s.product_sk
WHERE c.is_below_reorder_point AND NOT c.is_discontinued
