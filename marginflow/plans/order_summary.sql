-- One summary row per order over all its enriched lines.
SELECT order_id, order_date, state, status, payment_value, payment_method, installments, channel, medium, coupon_group,
       shipping_value, items, gross, net, cost, profit, margin, main_category
FROM order_rows
