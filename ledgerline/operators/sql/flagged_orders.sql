-- Enriched rows with a discount above 30% or shipping above 10% of the amount.
SELECT
    order_id, order_date, order_amount, order_quantity, discount_applied, shipping_cost,
    payment_method, customer_name, product_name, category_name,
    TIMESTAMP '2025-01-06 06:00:00' AS load_ts
FROM sales_enriched
WHERE coalesce(discount_applied, 0) > 0.30 OR coalesce(shipping_cost, 0) > 0.10 * order_amount
