WITH buyers AS (
    SELECT
        customer_id, (DATE '2027-06-30' - max(sale_date))::INT AS recency_days,
        count(DISTINCT order_id) AS frequency,
        coalesce(sum(revenue), 0)::DECIMAL(25, 2) AS monetary
    FROM sales_lines
    WHERE customer_id IS NOT NULL AND sale_date BETWEEN DATE '2022-01-01' AND DATE '2027-06-30'
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
