-- The 60 products with the highest net revenue.
SELECT CAST(row_number() OVER (ORDER BY net DESC, sku, sku_name, category, brand) AS INTEGER) AS rank,
       sku, sku_name, category, brand, quantity, net, profit, margin, action, stock
FROM product_report ORDER BY rank LIMIT 60
