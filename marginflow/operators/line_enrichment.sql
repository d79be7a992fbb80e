-- Enriched lines with amounts as doubles.
SELECT seq, order_id, sku, sku_name, created_ts, order_date, CAST(day AS INTEGER) AS day, category, channel, medium,
       coupon_group, is_prime, CAST(quantity AS DOUBLE) AS quantity, CAST(list_price AS DOUBLE) AS list_price,
       CAST(gross AS DOUBLE) AS gross, CAST(net AS DOUBLE) AS net, CAST(unit_cost AS DOUBLE) AS unit_cost,
       CAST(cost AS DOUBLE) AS cost, cost_source, is_gift, brand, status, payment_method, installments,
       CAST(payment_value AS DOUBLE) AS payment_value, CAST(shipping_value AS DOUBLE) AS shipping_value, state, city
FROM enriched
