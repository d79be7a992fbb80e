-- The 10 delivery states with the highest order net revenue.
SELECT CAST(row_number() OVER (ORDER BY net DESC, state) AS INTEGER) AS rank, state, orders, net FROM (
  SELECT state, CAST(count(*) AS BIGINT) AS orders, CAST(sum(CAST(net AS DECIMAL(38,6))) AS DOUBLE) AS net
  FROM order_rows GROUP BY state) t
ORDER BY rank LIMIT 10
