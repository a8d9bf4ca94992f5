SELECT
    strftime(d, '%Y%m%d')::INT AS date_sk, d::DATE AS full_date,
    year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day, quarter(d)::INT AS quarter,
    (isodow(d) - 1)::INT AS day_of_week, isodow(d) >= 6 AS is_weekend,
    count(o.order_id) AS order_count
FROM generate_series(DATE '2022-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(d)
LEFT JOIN shop_orders o ON (o.order_purchase_timestamp + INTERVAL 8 YEAR)::DATE = d::DATE
GROUP BY d
