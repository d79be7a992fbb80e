-- The export's current lines merged with the documents created since São Paulo
-- midnight of the latest document's local date; the last row per (order, code) wins.
SELECT coalesce(order_id, '') AS order_id, coalesce(sku, '') AS sku, source, src_seq, status, created_raw, sku_name,
       CAST(quantity AS DOUBLE) AS quantity, CAST(line_total AS DOUBLE) AS line_total
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, sku ORDER BY rnk DESC, sseq DESC, pos DESC) AS rn FROM (
    SELECT order_id, sku_raw AS sku, 'export' AS source, seq AS src_seq, 0 AS rnk, seq AS sseq, 0 AS pos,
           coalesce(status, '') AS status,
           coalesce(created_raw, '') AS created_raw,
           coalesce(sku_name, '') AS sku_name,
           CAST(quantity_v AS DOUBLE) AS quantity, CAST(line_total_v AS DOUBLE) AS line_total
    FROM (SELECT o.*, c.quantity AS quantity_v, c.line_total AS line_total_v,
                 row_number() OVER (PARTITION BY o.order_id, o.sku_raw ORDER BY o.seq DESC) AS k
          FROM order_lines o JOIN conformed_lines c ON o.seq = c.seq) x
    WHERE k = 1
    UNION ALL
    SELECT order_id, sku, 'document', seq, 1, seq, item_pos, status, created_raw, sku_name,
           CAST(quantity AS DOUBLE), line_total
    FROM doc_lines
    WHERE created_ts BETWEEN timezone('UTC', timezone('America/Sao_Paulo', date_trunc('day',
              timezone('America/Sao_Paulo', timezone('UTC', (SELECT max(created_ts) FROM good_docs))))))
          AND (SELECT max(created_ts) FROM good_docs)
  ) u
) m WHERE rn = 1
