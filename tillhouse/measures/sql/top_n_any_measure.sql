WITH
labelled AS (
    SELECT unnest(['product', 'city', 'category']) AS attribute, unnest([product_id, city, category]) AS member, *
    FROM sales_lines
),
merits AS (
    SELECT attribute, member, CASE attribute
        WHEN 'product' THEN count(DISTINCT order_id)
        WHEN 'city' THEN count(DISTINCT [customer_id])
        ELSE coalesce(sum(profit)::DOUBLE / nullif(sum(revenue), 0)::DOUBLE, 0) END AS merit
    FROM labelled GROUP BY attribute, member
),
kept AS (
    SELECT l.*, place, unnest([false, true]) AS is_total
    FROM (SELECT *, rank() OVER (PARTITION BY attribute ORDER BY merit DESC)::INT AS place FROM merits) m
    JOIN labelled l ON l.attribute = m.attribute AND l.member IS NOT DISTINCT FROM m.member
    WHERE place <= 10
)
SELECT
    attribute, is_total, if(is_total, NULL, member) AS member, if(is_total, NULL, place) AS rank,
    sum(revenue)::DECIMAL(25, 2) AS net_revenue, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT [customer_id]) AS customers,
    coalesce(sum(profit)::DOUBLE / nullif(sum(revenue), 0)::DOUBLE, 0) AS profit_margin
FROM kept
GROUP BY 1, 2, 3, 4
