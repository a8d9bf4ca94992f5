WITH
campaigns AS (
    SELECT DISTINCT campaign_id, start_date, end_date FROM marketing_campaigns
    WHERE end_date > start_date
),
orders AS (
    SELECT order_id, sale_date, sum(revenue) AS amount FROM sales_lines WHERE in_calendar GROUP BY ALL
)
SELECT
    campaign_id,
    count(order_id) FILTER (sale_date >= start_date) AS window_orders,
    coalesce(sum(amount) FILTER (sale_date >= start_date), 0)::DECIMAL(25, 2) AS window_revenue,
    coalesce(sum(amount) FILTER (sale_date < start_date), 0)::DECIMAL(25, 2) AS baseline_revenue,
    (window_revenue - baseline_revenue) / nullif(baseline_revenue, 0) AS uplift
FROM campaigns
LEFT JOIN orders ON sale_date >= start_date - (end_date - start_date)::INT AND sale_date < end_date
GROUP BY campaign_id
