WITH
earners AS (
    SELECT product_id, sum(revenue)::DECIMAL(25, 2) AS total_revenue FROM sales_lines
    WHERE product_id IS NOT NULL
    GROUP BY ALL HAVING sum(revenue) > 0
),
ranked AS (
    SELECT
        *, row_number() OVER best_first AS position, sum(total_revenue) OVER best_first AS so_far,
        sum(total_revenue) OVER () AS overall
    FROM earners
    WINDOW best_first AS (ORDER BY total_revenue DESC, product_id)
)
SELECT
    product_id, total_revenue, position, so_far / overall AS cumulative_share,
    CASE
        WHEN so_far - total_revenue < 0.80 * overall THEN 'A'
        WHEN so_far - total_revenue < 0.95 * overall THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
