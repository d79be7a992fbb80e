-- The 15 coupon families with the highest order net revenue.
SELECT CAST(row_number() OVER (ORDER BY net DESC, coupon_group) AS INTEGER) AS rank, coupon_group, orders, net FROM (
  SELECT coupon_group, CAST(count(*) AS BIGINT) AS orders, CAST(sum(CAST(net AS DECIMAL(38,6))) AS DOUBLE) AS net
  FROM order_rows WHERE coupon_group <> '' GROUP BY coupon_group) t
ORDER BY rank LIMIT 15
