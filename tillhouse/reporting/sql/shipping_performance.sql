SELECT
    carrier,
    (sign(sum(actual_days)) * 0.01
        * ((abs(sum(actual_days)) * 200 // nullif(count(actual_days), 0) + 1) // 2)
    )::DECIMAL(15, 2) AS avg_delivery_days,
    count(*) FILTER (actual_days > estimated_days) AS late_deliveries
FROM sales_lines
GROUP BY carrier
