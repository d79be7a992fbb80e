-- The 500 newest orders of the month to date, as of the latest good document's creation time.
SELECT CAST(row_number() OVER (ORDER BY created_ts DESC, order_id) AS INTEGER) AS rank, order_id, created_ts, seq FROM (
  SELECT order_id, max(seq) AS seq, arg_max(created_ts, seq) AS created_ts FROM good_docs GROUP BY order_id) o
WHERE created_ts BETWEEN (SELECT date_trunc('month', max(created_ts)) FROM good_docs) AND (SELECT max(created_ts) FROM good_docs)
ORDER BY rank LIMIT 500
