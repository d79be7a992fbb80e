-- Document lines created from 15 minutes before the cursor (a day before the latest
-- document) up to the latest document.
SELECT seq, item_pos, order_id, created_raw, status, sku, quantity, line_total FROM doc_lines
WHERE created_ts BETWEEN (SELECT max(created_ts) FROM good_docs) - INTERVAL 1 DAY - INTERVAL 15 MINUTES
                     AND (SELECT max(created_ts) FROM good_docs)
