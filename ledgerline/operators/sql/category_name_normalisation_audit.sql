-- Raw spellings of category names with the revenue of the products that carry them.
WITH sold AS (
    SELECT product_sk, sum(order_amount) AS amount FROM silver_sales_fact GROUP BY product_sk
)
SELECT
    category_name                                             AS raw_value,
    lower(trim(category_name))                                AS cleaned_value,
    coalesce(trim(category_name) IN ('Electronics', 'Clothing', 'Home & Garden', 'Sports', 'Books'), false) AS is_accepted,
    count(*)                                                  AS n_rows,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2))           AS revenue
FROM raw_product_category p LEFT JOIN sold s ON p.product_id IS NOT NULL AND md5(p.product_id) = s.product_sk
GROUP BY category_name
