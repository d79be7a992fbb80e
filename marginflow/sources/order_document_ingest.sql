-- One line per item of every good document.
SELECT seq, item_pos, order_id, created_raw, status, sku, sku_name, category_path, quantity, list_price, selling_price, line_total, payment_value, shipping_value, order_value, discounts, promotions, coupon, payment_method, installments, utm_source, utm_medium, utm_campaign, state, city, landed_at FROM doc_lines
