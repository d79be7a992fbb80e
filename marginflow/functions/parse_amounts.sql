-- The export's eight amount columns as numbers.
SELECT seq, CAST(quantity AS DOUBLE) AS quantity, CAST(list_price AS DOUBLE) AS list_price,
       CAST(selling_price AS DOUBLE) AS selling_price, CAST(line_total AS DOUBLE) AS line_total,
       CAST(payment_value AS DOUBLE) AS payment_value, CAST(shipping_value AS DOUBLE) AS shipping_value,
       CAST(order_total AS DOUBLE) AS order_total, CAST(discount_total AS DOUBLE) AS discount_total
FROM conformed_lines
