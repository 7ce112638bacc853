-- Pairs of subcategories that the same customers bought, against what chance would give.
WITH bought AS (
    SELECT DISTINCT customer_id, subcategory FROM sales_enriched
    WHERE customer_id IS NOT NULL AND subcategory <> 'Unknown'
), single AS (
    SELECT subcategory, count(*) AS n FROM bought GROUP BY subcategory
), pairs AS (
    SELECT a.subcategory AS subcategory_a, b.subcategory AS subcategory_b, count(*) AS both_bought
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.subcategory < b.subcategory
    GROUP BY ALL
)
SELECT
    subcategory_a,
    subcategory_b,
    x.n            AS customers_a,
    y.n            AS customers_b,
    both_bought    AS customers_both,
    CAST(both_bought AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM bought) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs
JOIN single x ON x.subcategory = subcategory_a
JOIN single y ON y.subcategory = subcategory_b
