-- Returning customers and their revenue per month of first order and later month.
WITH sales AS (
    SELECT customer_id, order_month, order_amount FROM sales_enriched
    WHERE order_month IS NOT NULL AND customer_id IS NOT NULL
), firsts AS (
    SELECT customer_id, min(order_month) AS cohort_month FROM sales GROUP BY customer_id
), months AS (
    SELECT cohort_month, order_month, count(DISTINCT customer_id) AS active, sum(order_amount) AS revenue
    FROM sales JOIN firsts USING (customer_id) GROUP BY ALL
), cohorts AS (
    SELECT cohort_month, count(*) AS customers FROM firsts GROUP BY cohort_month
)
SELECT
    m.cohort_month,
    m.order_month,
    CAST(date_diff('month', m.cohort_month, m.order_month) AS INTEGER) AS months_since_first,
    c.customers                                               AS cohort_customers,
    m.active                                                  AS active_customers,
    CAST(m.revenue AS DECIMAL(38,2))                          AS revenue,
    CASE WHEN z.revenue IS NULL OR z.revenue = 0 THEN NULL ELSE
        CAST(sign(m.revenue) * sign(z.revenue) * ((2 * abs(CAST(m.revenue * 100 AS HUGEINT)) * 10000 + abs(CAST(z.revenue * 100 AS HUGEINT)))
             // (2 * abs(CAST(z.revenue * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS revenue_retained_pct
FROM months m
JOIN cohorts c USING (cohort_month)
JOIN months z ON z.cohort_month = m.cohort_month AND z.order_month = m.cohort_month
