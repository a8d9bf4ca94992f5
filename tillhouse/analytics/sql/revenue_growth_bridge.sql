WITH
yearly AS (
    SELECT stated_product_id AS id, category, year(sale_date) AS sale_year, count(*) AS n, sum(revenue) AS amount
    FROM sales_lines WHERE in_calendar AND revenue IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT
        coalesce(a.sale_year, b.sale_year + 1)::INT AS later_year, coalesce(a.category, b.category) AS named,
        a.amount AS this_year, b.amount AS last_year, (a.n - b.n) * (b.amount * 100)::HUGEINT AS scaled,
        (sign(scaled) * ((2 * abs(scaled) + b.n) // (2 * b.n)))::DECIMAL(25, 0) * 0.01 AS volume
    FROM yearly a FULL JOIN yearly b ON a.id IS NOT DISTINCT FROM b.id AND a.sale_year = b.sale_year + 1
)
SELECT
    later_year AS year, named AS category,
    coalesce(sum(last_year), 0)::DECIMAL(25, 2) AS revenue_ly,
    coalesce(sum(volume), 0)::DECIMAL(25, 2) AS volume_effect,
    coalesce(sum(this_year - last_year - volume), 0)::DECIMAL(25, 2) AS price_effect,
    coalesce(sum(this_year) FILTER (last_year IS NULL), 0)::DECIMAL(25, 2) AS new_effect,
    coalesce(-sum(last_year) FILTER (this_year IS NULL), 0)::DECIMAL(25, 2) AS lost_effect,
    coalesce(sum(this_year), 0)::DECIMAL(25, 2) AS net_revenue
FROM compared
WHERE later_year BETWEEN 2023 AND 2030
GROUP BY ALL
