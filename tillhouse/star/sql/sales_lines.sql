-- Every order item whose order exists, with its product and account. Unknown ids are null.
SELECT
    i.order_id, i.order_item_id, i.carrier, i.shipping_method, i.export_date,
    i.product_id AS stated_product_id, i.seller_id AS stated_seller_id,
    o.customer_id AS stated_customer_id, o.order_status, o.return_reason, o.days_to_return,
    (o.order_purchase_timestamp + INTERVAL 8 YEAR)::DATE AS sale_date,
    coalesce(strftime(sale_date, '%Y%m%d')::INT, -1) AS date_sk,
    coalesce(year(sale_date) BETWEEN 2022 AND 2030, false) AS in_calendar,
    (20 * i.price)::DECIMAL(15, 2) AS revenue,
    (20 * i.price - p.cost_price)::DECIMAL(15, 2) AS profit,
    (20 * i.freight_value)::DECIMAL(15, 2) AS freight,
    -- Whole-number arithmetic, because DuckDB divides decimals as doubles.
    coalesce(
        sign(profit) * sign(revenue) * 0.0001
        * ((abs(profit * 100)::HUGEINT * 20000 // nullif(abs(revenue * 100)::HUGEINT, 0) + 1) // 2),
        0
    )::DECIMAL(18, 4) AS margin,
    floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))
        / 86400e6)::INT AS actual_days,
    floor((epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_purchase_timestamp))
        / 86400e6)::INT AS estimated_days,
    p.product_id, p.sku, p.brand, p.collection, p.supplier, p.cost_price, p.product_category_name,
    t.product_category_name_english AS category,
    c.customer_id, c.customer_unique_id, c.city, c.gender, c.income_segment, c.loyalty_tier,
    c.preferred_channel, c.customer_segment, c.estimated_clv,
    CASE
        WHEN c.age BETWEEN 18 AND 25 THEN '18-25'
        WHEN c.age BETWEEN 26 AND 35 THEN '26-35'
        WHEN c.age BETWEEN 36 AND 45 THEN '36-45'
        WHEN c.age BETWEEN 46 AND 55 THEN '46-55'
        WHEN c.age BETWEEN 56 AND 100 THEN '55+'
    END AS age_group
FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN product_master p ON p.product_id = i.product_id
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
LEFT JOIN customer_profiles c ON c.customer_id = o.customer_id
