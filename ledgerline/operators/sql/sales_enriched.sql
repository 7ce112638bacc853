-- Every silver sale with its customer, product and category attributes (left joins).
SELECT
    s.*,
    u.customer_name,
    u.customer_email,
    u.status                                      AS customer_status,
    u.is_active                                   AS customer_is_active,
    coalesce(p.product_name, 'Unknown Product')   AS product_name,
    coalesce(c.category_id, 'UNKNOWN')            AS category_id,
    coalesce(c.category_name, 'Unknown')          AS category_name,
    coalesce(c.subcategory, 'Unknown')            AS subcategory,
    c.brand,
    c.cost_price,
    c.retail_price,
    c.gross_margin_amount,
    c.margin_percent,
    c.is_discontinued,
    c.is_below_reorder_point,
    s.is_high_discount OR s.is_high_shipping      AS is_flagged_for_review
FROM silver_sales_fact s
LEFT JOIN silver_products p ON s.product_sk = p.product_sk
LEFT JOIN silver_product_category c ON s.product_sk = c.product_sk
LEFT JOIN silver_customers u ON s.customer_sk = u.customer_sk
