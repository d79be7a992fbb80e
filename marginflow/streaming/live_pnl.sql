-- The stream's end state (see order_stream_sync.sql) as order lines with numbers
-- written as text, so the same enrichment applies; shadows the export's view.
order_lines AS (
  SELECT seq, order_id, created_raw, status, sku AS sku_raw, sku_name, category_path,
         CAST(quantity AS VARCHAR) AS quantity, CAST(list_price AS VARCHAR) AS list_price,
         CAST(selling_price AS VARCHAR) AS selling_price, CAST(line_total AS VARCHAR) AS line_total,
         CAST(payment_value AS VARCHAR) AS payment_value, CAST(shipping_value AS VARCHAR) AS shipping_value,
         CAST(order_value AS VARCHAR) AS order_total, CAST(discounts AS VARCHAR) AS discount_total,
         promotions AS discount_names, coupon, payment_method, CAST(installments AS VARCHAR) AS installments,
         utm_source, utm_medium, utm_campaign, state, city, landed_at AS ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, sku ORDER BY seq DESC, item_pos DESC) AS rn
        FROM doc_lines WHERE created_ts IS NOT NULL) t
  WHERE rn = 1
)
