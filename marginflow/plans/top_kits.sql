-- The 20 kits with the highest net revenue.
SELECT CAST(row_number() OVER (ORDER BY net DESC, sku, sku_name) AS INTEGER) AS rank, sku, sku_name, net, margin, action
FROM kit_report WHERE net > 0 ORDER BY rank LIMIT 20
