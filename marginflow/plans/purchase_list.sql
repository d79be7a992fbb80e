-- Urgent and high-priority products to buy.
SELECT CAST(row_number() OVER (ORDER BY priority, suggestion DESC, sku) AS INTEGER) AS position,
       sku, name, quantity, rate, projection, available, suggestion, priority
FROM guide WHERE priority IN ('🔴 URGENTE', '🟠 ALTA')
