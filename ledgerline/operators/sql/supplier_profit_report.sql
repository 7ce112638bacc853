-- Revenue after discounts, purchase cost and profit per supplier.
WITH g AS (
    SELECT c.supplier_id,
           count(DISTINCT s.order_sk)              AS orders,
           sum(s.order_quantity)                   AS units,
           sum(s.net_order_amount)                 AS net,
           sum(CAST(c.cost_price * s.order_quantity AS DECIMAL(30,2))) AS cost
    FROM silver_sales_fact s JOIN silver_product_category c ON s.product_sk = c.product_sk
    WHERE s.net_order_amount IS NOT NULL AND s.order_quantity IS NOT NULL AND c.cost_price IS NOT NULL
    GROUP BY c.supplier_id
)
SELECT
    supplier_id,
    orders                                                    AS total_orders,
    CAST(units AS BIGINT)                                     AS units_sold,
    CAST(net AS DECIMAL(38,2))                                AS net_revenue,
    CAST(cost AS DECIMAL(38,2))                               AS purchase_cost,
    CAST(net - cost AS DECIMAL(38,2))                         AS gross_profit,
    CASE WHEN net = 0 THEN NULL ELSE
        CAST(sign(net - cost) * sign(net) * ((2 * abs(CAST((net - cost) * 100 AS HUGEINT)) * 10000 + abs(CAST(net * 100 AS HUGEINT)))
             // (2 * abs(CAST(net * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS profit_pct
FROM g
