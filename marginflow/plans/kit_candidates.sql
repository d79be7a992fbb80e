-- Pairs of single products that share orders.
, bought AS (
  SELECT order_id, sku, sum(net - cost) AS profit FROM enriched
  WHERE NOT is_gift AND sku <> '' AND category NOT IN ('Kit/Duplinha', 'Atacado') GROUP BY order_id, sku
), orders_of AS (
  SELECT sku, count(*) AS orders FROM bought GROUP BY sku
), pairs AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_together, sum(a.profit + b.profit) AS profit
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.sku < b.sku GROUP BY 1, 2
)
SELECT sku_a, sku_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM bought) / CAST(a.orders * b.orders AS DOUBLE) AS lift,
       CAST(profit AS DOUBLE) AS profit
FROM pairs JOIN orders_of a ON a.sku = sku_a JOIN orders_of b ON b.sku = sku_b
