-- The last landed row per order and untrimmed code (nulls equal).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, sku_raw ORDER BY seq DESC) AS rn FROM order_lines
) t WHERE rn = 1
