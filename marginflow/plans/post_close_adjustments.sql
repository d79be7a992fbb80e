-- Orders whose revenue changed after their month's local close.
, landed AS (
  SELECT o.seq, o.order_id, o.sku_raw, o.ingested_at, c.order_date, contains(lower(c.status), 'cancel') AS cancelled,
    CASE WHEN contains(lower(c.status), 'cancel') OR regexp_matches(upper(c.sku), 'BRINDESITE|PRIMEA1|PKM426-4|MIMORA|BSG-TESTER')
         THEN 0 ELSE c.line_total END AS net
  FROM order_lines o JOIN conformed_lines c USING (seq)
), months AS (
  SELECT order_id, CAST(date_trunc('month', arg_min(order_date, seq)) AS DATE) AS month
  FROM landed WHERE order_date IS NOT NULL GROUP BY order_id
), timed AS (
  SELECT l.*, m.month, CAST(l.ingested_at AS TIMESTAMP) <
    timezone('UTC', timezone('America/Sao_Paulo', CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP))) AS in_time
  FROM landed l JOIN months m USING (order_id)
), current_lines AS (
  SELECT order_id, sum(net) AS net, bool_and(cancelled) AS cancelled FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, sku_raw ORDER BY seq DESC) AS rn FROM timed) WHERE rn = 1 GROUP BY order_id
), closed_lines AS (
  SELECT order_id, sum(net) AS net FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, sku_raw ORDER BY seq DESC) AS rn FROM timed WHERE in_time)
  WHERE rn = 1 GROUP BY order_id
)
SELECT n.order_id, m.month, CAST(coalesce(c.net, 0) AS DOUBLE) AS closed_net, CAST(n.net AS DOUBLE) AS current_net,
       CAST(n.net - coalesce(c.net, 0) AS DOUBLE) AS adjustment,
       CASE WHEN c.order_id IS NULL THEN 'late' WHEN n.cancelled THEN 'cancelled' ELSE 'changed' END AS reason
FROM current_lines n JOIN months m USING (order_id) LEFT JOIN closed_lines c USING (order_id)
WHERE n.net <> coalesce(c.net, 0)
