-- Enriched order lines in DuckDB SQL, the reference the Spark jobs are tested against:
-- the export typed, cancelled lines dropped, times localized to São Paulo, labels
-- derived and each line costed by the cascade (gift, override, Prime override,
-- promotion, kit file, billing stock, none).  Expects views named after the tables.
conformed AS (
  SELECT seq, ingested_at,
    order_id,
    (CASE WHEN sku_name IS NULL OR sku_name IN ('nan', 'None') THEN '' ELSE sku_name END) AS sku_name,
    (CASE WHEN category_path IS NULL OR category_path IN ('nan', 'None') THEN '' ELSE category_path END) AS category_path,
    (CASE WHEN discount_names IS NULL OR discount_names IN ('nan', 'None') THEN '' ELSE discount_names END) AS discount_names,
    (CASE WHEN coupon IS NULL OR coupon IN ('nan', 'None') THEN '' ELSE coupon END) AS coupon,
    (CASE WHEN utm_source IS NULL OR utm_source IN ('nan', 'None') THEN '' ELSE utm_source END) AS utm_source,
    (CASE WHEN utm_medium IS NULL OR utm_medium IN ('nan', 'None') THEN '' ELSE utm_medium END) AS utm_medium,
    (CASE WHEN utm_campaign IS NULL OR utm_campaign IN ('nan', 'None') THEN '' ELSE utm_campaign END) AS utm_campaign,
    (CASE WHEN state IS NULL OR state IN ('nan', 'None') THEN '' ELSE state END) AS state,
    (CASE WHEN city IS NULL OR city IN ('nan', 'None') THEN '' ELSE city END) AS city,
    regexp_replace((CASE WHEN created_raw IS NULL OR created_raw IN ('nan', 'None') THEN '' ELSE created_raw END), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS created_raw,
    regexp_replace((CASE WHEN status IS NULL OR status IN ('nan', 'None') THEN '' ELSE status END), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS status,
    coalesce(regexp_replace(sku_raw, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS sku,
    regexp_replace((CASE WHEN payment_method IS NULL OR payment_method IN ('nan', 'None') THEN '' ELSE payment_method END), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS payment_method,
    (CASE WHEN regexp_matches(regexp_replace(installments, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(installments, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS INTEGER) END) AS installments,
    regexp_replace(replace(replace(coalesce(quantity, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS quantity__s,
    regexp_replace(replace(replace(coalesce(list_price, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS list_price__s,
    regexp_replace(replace(replace(coalesce(selling_price, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS selling_price__s,
    regexp_replace(replace(replace(coalesce(line_total, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS line_total__s,
    regexp_replace(replace(replace(coalesce(payment_value, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS payment_value__s,
    regexp_replace(replace(replace(coalesce(shipping_value, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS shipping_value__s,
    regexp_replace(replace(replace(coalesce(order_total, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS order_total__s,
    regexp_replace(replace(replace(coalesce(discount_total, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS discount_total__s
  FROM order_lines
),
conformed_n AS (
  SELECT * EXCLUDE (quantity__s, list_price__s, selling_price__s, line_total__s, payment_value__s, shipping_value__s, order_total__s, discount_total__s),
    (CASE WHEN regexp_matches(quantity__s, ',[^.]*$') THEN translate(quantity__s, ',.', '.') ELSE translate(quantity__s, ',', '') END) AS quantity__n,
    (CASE WHEN regexp_matches(list_price__s, ',[^.]*$') THEN translate(list_price__s, ',.', '.') ELSE translate(list_price__s, ',', '') END) AS list_price__n,
    (CASE WHEN regexp_matches(selling_price__s, ',[^.]*$') THEN translate(selling_price__s, ',.', '.') ELSE translate(selling_price__s, ',', '') END) AS selling_price__n,
    (CASE WHEN regexp_matches(line_total__s, ',[^.]*$') THEN translate(line_total__s, ',.', '.') ELSE translate(line_total__s, ',', '') END) AS line_total__n,
    (CASE WHEN regexp_matches(payment_value__s, ',[^.]*$') THEN translate(payment_value__s, ',.', '.') ELSE translate(payment_value__s, ',', '') END) AS payment_value__n,
    (CASE WHEN regexp_matches(shipping_value__s, ',[^.]*$') THEN translate(shipping_value__s, ',.', '.') ELSE translate(shipping_value__s, ',', '') END) AS shipping_value__n,
    (CASE WHEN regexp_matches(order_total__s, ',[^.]*$') THEN translate(order_total__s, ',.', '.') ELSE translate(order_total__s, ',', '') END) AS order_total__n,
    (CASE WHEN regexp_matches(discount_total__s, ',[^.]*$') THEN translate(discount_total__s, ',.', '.') ELSE translate(discount_total__s, ',', '') END) AS discount_total__n
  FROM conformed
),
conformed_v AS (
  SELECT * EXCLUDE (quantity__n, list_price__n, selling_price__n, line_total__n, payment_value__n, shipping_value__n, order_total__n, discount_total__n),
    (CASE WHEN regexp_matches(quantity__n, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN coalesce(TRY_CAST(quantity__n AS DECIMAL(18,6)), TRY_CAST(TRY_CAST(quantity__n AS DOUBLE) AS DECIMAL(18,6)), 0) ELSE CAST(0 AS DECIMAL(18,6)) END) AS quantity,
    (CASE WHEN regexp_matches(list_price__n, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN coalesce(TRY_CAST(list_price__n AS DECIMAL(18,6)), TRY_CAST(TRY_CAST(list_price__n AS DOUBLE) AS DECIMAL(18,6)), 0) ELSE CAST(0 AS DECIMAL(18,6)) END) AS list_price,
    (CASE WHEN regexp_matches(selling_price__n, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN coalesce(TRY_CAST(selling_price__n AS DECIMAL(18,6)), TRY_CAST(TRY_CAST(selling_price__n AS DOUBLE) AS DECIMAL(18,6)), 0) ELSE CAST(0 AS DECIMAL(18,6)) END) AS selling_price,
    (CASE WHEN regexp_matches(line_total__n, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN coalesce(TRY_CAST(line_total__n AS DECIMAL(18,6)), TRY_CAST(TRY_CAST(line_total__n AS DOUBLE) AS DECIMAL(18,6)), 0) ELSE CAST(0 AS DECIMAL(18,6)) END) AS line_total,
    (CASE WHEN regexp_matches(payment_value__n, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN coalesce(TRY_CAST(payment_value__n AS DECIMAL(18,6)), TRY_CAST(TRY_CAST(payment_value__n AS DOUBLE) AS DECIMAL(18,6)), 0) ELSE CAST(0 AS DECIMAL(18,6)) END) AS payment_value,
    (CASE WHEN regexp_matches(shipping_value__n, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN coalesce(TRY_CAST(shipping_value__n AS DECIMAL(18,6)), TRY_CAST(TRY_CAST(shipping_value__n AS DOUBLE) AS DECIMAL(18,6)), 0) ELSE CAST(0 AS DECIMAL(18,6)) END) AS shipping_value,
    (CASE WHEN regexp_matches(order_total__n, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN coalesce(TRY_CAST(order_total__n AS DECIMAL(18,6)), TRY_CAST(TRY_CAST(order_total__n AS DOUBLE) AS DECIMAL(18,6)), 0) ELSE CAST(0 AS DECIMAL(18,6)) END) AS order_total,
    (CASE WHEN regexp_matches(discount_total__n, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN coalesce(TRY_CAST(discount_total__n AS DECIMAL(18,6)), TRY_CAST(TRY_CAST(discount_total__n AS DOUBLE) AS DECIMAL(18,6)), 0) ELSE CAST(0 AS DECIMAL(18,6)) END) AS discount_total,
    (CASE WHEN regexp_matches(created_raw, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') AND ((CASE WHEN (length(created_raw) >= 16 AND substr(created_raw, 11, 1) IN ('T', ' ')) THEN CAST(substr(created_raw, 12, 2) AS INTEGER) ELSE 0 END) < 24 AND (CASE WHEN (length(created_raw) >= 16 AND substr(created_raw, 11, 1) IN ('T', ' ')) THEN CAST(substr(created_raw, 15, 2) AS INTEGER) ELSE 0 END) < 60 AND (CASE WHEN (length(created_raw) >= 16 AND substr(created_raw, 11, 1) IN ('T', ' ')) AND substr(created_raw, 17, 1) = ':' THEN CAST(substr(created_raw, 18, 2) AS INTEGER) ELSE 0 END) < 60) THEN CAST(TRY_CAST(substr(created_raw, 1, 10) AS DATE) AS TIMESTAMP) + to_hours((CASE WHEN (length(created_raw) >= 16 AND substr(created_raw, 11, 1) IN ('T', ' ')) THEN CAST(substr(created_raw, 12, 2) AS INTEGER) ELSE 0 END)) + to_minutes((CASE WHEN (length(created_raw) >= 16 AND substr(created_raw, 11, 1) IN ('T', ' ')) THEN CAST(substr(created_raw, 15, 2) AS INTEGER) ELSE 0 END)) + to_seconds((CASE WHEN (length(created_raw) >= 16 AND substr(created_raw, 11, 1) IN ('T', ' ')) AND substr(created_raw, 17, 1) = ':' THEN CAST(substr(created_raw, 18, 2) AS INTEGER) ELSE 0 END)) + to_microseconds(CAST(rpad(left(regexp_extract(created_raw, '\.([0-9]+)', 1), 6), 6, '0') AS INTEGER)) - to_minutes((CASE WHEN regexp_extract(created_raw, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(regexp_extract(created_raw, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(created_raw, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract(created_raw, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1), 5, 2) AS INTEGER)) END)) WHEN regexp_matches(created_raw, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$') AND (CAST(string_split(coalesce(string_split(created_raw, ' ')[2], '0:00'), ':')[1] AS INTEGER) < 24 AND CAST(string_split(coalesce(string_split(created_raw, ' ')[2], '0:00'), ':')[2] AS INTEGER) < 60 AND coalesce(CAST(string_split(coalesce(string_split(created_raw, ' ')[2], '0:00'), ':')[3] AS INTEGER), 0) < 60) THEN CAST(coalesce(TRY_CAST(string_split(string_split(created_raw, ' ')[1], '/')[3] || '-' || lpad(string_split(string_split(created_raw, ' ')[1], '/')[1], 2, '0') || '-' || lpad(string_split(string_split(created_raw, ' ')[1], '/')[2], 2, '0') AS DATE), TRY_CAST(string_split(string_split(created_raw, ' ')[1], '/')[3] || '-' || lpad(string_split(string_split(created_raw, ' ')[1], '/')[2], 2, '0') || '-' || lpad(string_split(string_split(created_raw, ' ')[1], '/')[1], 2, '0') AS DATE)) AS TIMESTAMP) + to_hours(CAST(string_split(coalesce(string_split(created_raw, ' ')[2], '0:00'), ':')[1] AS INTEGER)) + to_minutes(CAST(string_split(coalesce(string_split(created_raw, ' ')[2], '0:00'), ':')[2] AS INTEGER)) + to_seconds(coalesce(CAST(string_split(coalesce(string_split(created_raw, ' ')[2], '0:00'), ':')[3] AS INTEGER), 0)) END) AS created_ts
  FROM conformed_n
),
conformed_lines AS (
  SELECT *, CAST(timezone('America/Sao_Paulo', timezone('UTC', created_ts)) AS DATE) AS order_date, coalesce(day(CAST(timezone('America/Sao_Paulo', timezone('UTC', created_ts)) AS DATE)), 0) AS day
  FROM conformed_v
),
billing AS (
  SELECT seq, regexp_replace(sku, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS sku, (CASE WHEN regexp_matches((CASE WHEN regexp_matches(regexp_replace(replace(replace(coalesce(unit_cost, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',[^.]*$') THEN translate(regexp_replace(replace(replace(coalesce(unit_cost, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',.', '.') ELSE translate(regexp_replace(replace(replace(coalesce(unit_cost, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') END), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN coalesce(TRY_CAST((CASE WHEN regexp_matches(regexp_replace(replace(replace(coalesce(unit_cost, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',[^.]*$') THEN translate(regexp_replace(replace(replace(coalesce(unit_cost, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',.', '.') ELSE translate(regexp_replace(replace(replace(coalesce(unit_cost, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') END) AS DECIMAL(18,6)), TRY_CAST(TRY_CAST((CASE WHEN regexp_matches(regexp_replace(replace(replace(coalesce(unit_cost, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',[^.]*$') THEN translate(regexp_replace(replace(replace(coalesce(unit_cost, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',.', '.') ELSE translate(regexp_replace(replace(replace(coalesce(unit_cost, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') END) AS DOUBLE) AS DECIMAL(18,6)), 0) ELSE CAST(0 AS DECIMAL(18,6)) END) AS unit_cost,
    (CASE WHEN regexp_matches((CASE WHEN regexp_matches(regexp_replace(replace(replace(coalesce(balance, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',[^.]*$') THEN translate(regexp_replace(replace(replace(coalesce(balance, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',.', '.') ELSE translate(regexp_replace(replace(replace(coalesce(balance, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') END), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN coalesce(TRY_CAST((CASE WHEN regexp_matches(regexp_replace(replace(replace(coalesce(balance, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',[^.]*$') THEN translate(regexp_replace(replace(replace(coalesce(balance, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',.', '.') ELSE translate(regexp_replace(replace(replace(coalesce(balance, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') END) AS DECIMAL(18,6)), TRY_CAST(TRY_CAST((CASE WHEN regexp_matches(regexp_replace(replace(replace(coalesce(balance, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',[^.]*$') THEN translate(regexp_replace(replace(replace(coalesce(balance, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',.', '.') ELSE translate(regexp_replace(replace(replace(coalesce(balance, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') END) AS DOUBLE) AS DECIMAL(18,6)), 0) ELSE CAST(0 AS DECIMAL(18,6)) END) - (CASE WHEN regexp_matches((CASE WHEN regexp_matches(regexp_replace(replace(replace(coalesce(reserved, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',[^.]*$') THEN translate(regexp_replace(replace(replace(coalesce(reserved, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',.', '.') ELSE translate(regexp_replace(replace(replace(coalesce(reserved, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') END), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN coalesce(TRY_CAST((CASE WHEN regexp_matches(regexp_replace(replace(replace(coalesce(reserved, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',[^.]*$') THEN translate(regexp_replace(replace(replace(coalesce(reserved, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',.', '.') ELSE translate(regexp_replace(replace(replace(coalesce(reserved, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') END) AS DECIMAL(18,6)), TRY_CAST(TRY_CAST((CASE WHEN regexp_matches(regexp_replace(replace(replace(coalesce(reserved, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',[^.]*$') THEN translate(regexp_replace(replace(replace(coalesce(reserved, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',.', '.') ELSE translate(regexp_replace(replace(replace(coalesce(reserved, ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') END) AS DOUBLE) AS DECIMAL(18,6)), 0) ELSE CAST(0 AS DECIMAL(18,6)) END) AS available, coalesce(regexp_replace(brand, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS brand
  FROM stock_ledger WHERE regexp_replace(warehouse, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = 'FATURAMENTO' AND sku IS NOT NULL
),
kit_header AS (
  SELECT seq AS header_seq, CASE WHEN len(list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), ';'), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) = 3 AND list_sort(list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), ';'), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) = list_sort(['Código', 'Almoxarifado', 'Custo unit. líquido']) THEN ';' WHEN len(list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), ','), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) = 3 AND list_sort(list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), ','), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) = list_sort(['Código', 'Almoxarifado', 'Custo unit. líquido']) THEN ',' WHEN len(list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), chr(9)), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) = 3 AND list_sort(list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), chr(9)), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) = list_sort(['Código', 'Almoxarifado', 'Custo unit. líquido']) THEN 'TAB' WHEN len(list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), '|'), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) = 3 AND list_sort(list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), '|'), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) = list_sort(['Código', 'Almoxarifado', 'Custo unit. líquido']) THEN '|' END AS sep, CASE WHEN len(list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), ';'), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) = 3 AND list_sort(list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), ';'), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) = list_sort(['Código', 'Almoxarifado', 'Custo unit. líquido']) THEN list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), ';'), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) WHEN len(list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), ','), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) = 3 AND list_sort(list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), ','), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) = list_sort(['Código', 'Almoxarifado', 'Custo unit. líquido']) THEN list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), ','), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) WHEN len(list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), chr(9)), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) = 3 AND list_sort(list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), chr(9)), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) = list_sort(['Código', 'Almoxarifado', 'Custo unit. líquido']) THEN list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), chr(9)), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) WHEN len(list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), '|'), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) = 3 AND list_sort(list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), '|'), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) = list_sort(['Código', 'Almoxarifado', 'Custo unit. líquido']) THEN list_transform(string_split(replace(replace(line, chr(0), ''), chr(65279), ''), '|'), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) END AS names
  FROM kit_cost_lines ORDER BY seq LIMIT 1
),
kit_fields AS (
  SELECT k.seq, h.names,
    (CASE WHEN left(CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 1) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 1) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 1) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 1) END, 1) = '"' AND right(CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 1) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 1) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 1) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 1) END, 1) = '"' AND length(CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 1) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 1) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 1) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 1) END) >= 2 THEN replace(substr(CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 1) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 1) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 1) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 1) END, 2, length(CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 1) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 1) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 1) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 1) END) - 2), '""', '"') ELSE CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 1) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 1) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 1) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 1) END END) AS f1,
    (CASE WHEN left(CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 2) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 2) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 2) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 2) END, 1) = '"' AND right(CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 2) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 2) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 2) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 2) END, 1) = '"' AND length(CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 2) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 2) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 2) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 2) END) >= 2 THEN replace(substr(CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 2) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 2) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 2) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 2) END, 2, length(CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 2) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 2) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 2) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 2) END) - 2), '""', '"') ELSE CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 2) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 2) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 2) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 2) END END) AS f2,
    (CASE WHEN left(CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 3) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 3) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 3) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 3) END, 1) = '"' AND right(CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 3) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 3) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 3) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 3) END, 1) = '"' AND length(CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 3) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 3) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 3) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 3) END) >= 2 THEN replace(substr(CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 3) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 3) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 3) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 3) END, 2, length(CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 3) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 3) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 3) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 3) END) - 2), '""', '"') ELSE CASE h.sep WHEN ';' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)', 3) WHEN ',' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 3) WHEN 'TAB' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)', 3) WHEN '|' THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)', 3) END END) AS f3
  FROM kit_cost_lines k, kit_header h
  WHERE k.seq <> h.header_seq AND regexp_replace(k.line, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND h.sep IS NOT NULL
    AND regexp_matches(k.line, CASE h.sep WHEN ';' THEN '^("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*);("(?:[^"]|"")*"|[^;"]*)' WHEN ',' THEN '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)' WHEN 'TAB' THEN '^("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)\t("(?:[^"]|"")*"|[^\t"]*)' WHEN '|' THEN '^("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)\|("(?:[^"]|"")*"|[^\|"]*)' END)
),
kit_records AS (
  SELECT seq, regexp_replace([f1, f2, f3][list_position(names, 'Código')], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS sku, (CASE WHEN regexp_matches((CASE WHEN regexp_matches(regexp_replace(replace(replace(coalesce([f1, f2, f3][list_position(names, 'Custo unit. líquido')], ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',[^.]*$') THEN translate(regexp_replace(replace(replace(coalesce([f1, f2, f3][list_position(names, 'Custo unit. líquido')], ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',.', '.') ELSE translate(regexp_replace(replace(replace(coalesce([f1, f2, f3][list_position(names, 'Custo unit. líquido')], ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') END), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN coalesce(TRY_CAST((CASE WHEN regexp_matches(regexp_replace(replace(replace(coalesce([f1, f2, f3][list_position(names, 'Custo unit. líquido')], ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',[^.]*$') THEN translate(regexp_replace(replace(replace(coalesce([f1, f2, f3][list_position(names, 'Custo unit. líquido')], ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',.', '.') ELSE translate(regexp_replace(replace(replace(coalesce([f1, f2, f3][list_position(names, 'Custo unit. líquido')], ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') END) AS DECIMAL(18,6)), TRY_CAST(TRY_CAST((CASE WHEN regexp_matches(regexp_replace(replace(replace(coalesce([f1, f2, f3][list_position(names, 'Custo unit. líquido')], ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',[^.]*$') THEN translate(regexp_replace(replace(replace(coalesce([f1, f2, f3][list_position(names, 'Custo unit. líquido')], ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',.', '.') ELSE translate(regexp_replace(replace(replace(coalesce([f1, f2, f3][list_position(names, 'Custo unit. líquido')], ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') END) AS DOUBLE) AS DECIMAL(18,6)), 0) ELSE CAST(0 AS DECIMAL(18,6)) END) AS unit_cost
  FROM kit_fields WHERE regexp_replace([f1, f2, f3][list_position(names, 'Almoxarifado')], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = 'FATURAMENTO' AND [f1, f2, f3][list_position(names, 'Código')] IS NOT NULL
),
codes AS (
  SELECT code,
    arg_max(unit_cost, seq) FILTER (WHERE is_kit) AS kit_cost, bool_or(is_kit) AS has_kit,
    arg_max(unit_cost, seq) FILTER (WHERE NOT is_kit) AS stock_cost, bool_or(NOT is_kit) AS has_stock,
    CAST(sum(available) FILTER (WHERE NOT is_kit) AS DECIMAL(18,6)) AS available,
    arg_min(brand, seq) FILTER (WHERE NOT is_kit) AS brand
  FROM (SELECT sku AS code, seq, unit_cost, available, brand, false AS is_kit FROM billing
        UNION ALL SELECT sku AS code, seq, unit_cost, NULL, NULL, true FROM kit_records)
  GROUP BY code
),
promo_cells AS (
  SELECT seq, sheet_id, cells, regexp_replace(cells[3], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS code FROM promo_sheet
),
promo_data AS (
  SELECT p.seq, p.sheet_id, upper(p.code) AS sku_key,
    CASE WHEN regexp_replace(cells[10], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(cells[10], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('', 'nan') THEN 'forever' ELSE regexp_replace(cells[10], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END AS validity,
    (CASE WHEN regexp_matches((CASE WHEN regexp_matches(regexp_replace(replace(replace(coalesce(regexp_replace(cells[23], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',[^.]*$') THEN translate(regexp_replace(replace(replace(coalesce(regexp_replace(cells[23], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',.', '.') ELSE translate(regexp_replace(replace(replace(coalesce(regexp_replace(cells[23], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') END), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN coalesce(TRY_CAST((CASE WHEN regexp_matches(regexp_replace(replace(replace(coalesce(regexp_replace(cells[23], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',[^.]*$') THEN translate(regexp_replace(replace(replace(coalesce(regexp_replace(cells[23], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',.', '.') ELSE translate(regexp_replace(replace(replace(coalesce(regexp_replace(cells[23], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') END) AS DECIMAL(18,6)), TRY_CAST(TRY_CAST((CASE WHEN regexp_matches(regexp_replace(replace(replace(coalesce(regexp_replace(cells[23], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',[^.]*$') THEN translate(regexp_replace(replace(replace(coalesce(regexp_replace(cells[23], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',.', '.') ELSE translate(regexp_replace(replace(replace(coalesce(regexp_replace(cells[23], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), chr(0), ''), 'R$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') END) AS DOUBLE) AS DECIMAL(18,6)), 0) ELSE CAST(0 AS DECIMAL(18,6)) END) AS unit_cost
  FROM promo_cells p JOIN (SELECT sheet_id, min(seq) AS header_seq FROM promo_cells WHERE code = 'Código' GROUP BY sheet_id) h
    ON p.sheet_id = h.sheet_id
  WHERE p.seq > h.header_seq AND p.code IS NOT NULL AND p.code NOT IN ('', 'nan', 'Código')
),
promos AS (SELECT * FROM promo_data WHERE unit_cost > 0),
calendar AS (
  SELECT r.source, r.seq, r.sku_key, r.validity, CAST(d.day AS INTEGER) AS day, r.unit_cost
  FROM (SELECT 'promotion' AS source, seq, sku_key, validity, unit_cost FROM promos
        UNION ALL SELECT 'override', seq, upper(sku_key), validity, CAST(unit_cost AS DECIMAL(18,6)) FROM cost_overrides) r,
       (SELECT range AS day FROM range(0, 32)) d
  WHERE coalesce(CASE WHEN regexp_replace(r.validity, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(r.validity, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('', 'nan', 'forever', 'TRUE', 'PC', '-') THEN true WHEN regexp_matches(regexp_replace(r.validity, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^([0-9]+)\s*[aà]\s*([0-9]+)') THEN TRY_CAST(regexp_extract(regexp_replace(r.validity, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^([0-9]+)\s*[aà]\s*([0-9]+)', 1) AS BIGINT) <= d.day AND d.day <= TRY_CAST(regexp_extract(regexp_replace(r.validity, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^([0-9]+)\s*[aà]\s*([0-9]+)', 2) AS BIGINT) WHEN regexp_matches(regexp_replace(r.validity, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^([0-9]+)\s+e\s+([0-9]+)') THEN d.day = TRY_CAST(regexp_extract(regexp_replace(r.validity, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^([0-9]+)\s+e\s+([0-9]+)', 1) AS BIGINT) OR d.day = TRY_CAST(regexp_extract(regexp_replace(r.validity, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^([0-9]+)\s+e\s+([0-9]+)', 2) AS BIGINT) WHEN contains(regexp_replace(r.validity, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '•') THEN list_contains(list_transform(list_filter(string_split(regexp_replace(r.validity, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '•'), lambda p: regexp_matches(regexp_replace(p, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$')), lambda p: TRY_CAST(regexp_replace(p, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS BIGINT)), d.day) WHEN regexp_matches(regexp_replace(r.validity, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN d.day = TRY_CAST(regexp_replace(r.validity, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS BIGINT) ELSE true END, false)
),
by_day AS (
  SELECT sku_key, day,
    arg_min(unit_cost, seq) FILTER (WHERE source = 'override') AS override_cost,
    arg_min(unit_cost, seq) FILTER (WHERE source = 'promotion') AS promo_cost
  FROM calendar GROUP BY sku_key, day
),
prime AS (
  SELECT upper(sku_key) AS prime_key, arg_min(CAST(unit_cost AS DECIMAL(18,6)), seq) AS prime_cost
  FROM cost_overrides WHERE validity = '6-7 Prime' GROUP BY upper(sku_key)
),
labelled AS (
  SELECT seq, order_id, sku, sku_name, created_ts, order_date, day,
    (CASE WHEN category_path IS NULL OR category_path IN ('', 'nan', 'None') THEN 'Outros' WHEN contains(('/' || regexp_replace(category_path, '^/+|/+$', '', 'g') || '/'), '/8/458/') OR contains(('/' || regexp_replace(category_path, '^/+|/+$', '', 'g') || '/'), '/8/485/') THEN 'Kit/Duplinha' WHEN contains(('/' || regexp_replace(category_path, '^/+|/+$', '', 'g') || '/'), '/8/457/') OR contains(('/' || regexp_replace(category_path, '^/+|/+$', '', 'g') || '/'), '/8/486/') THEN 'Atacado' WHEN contains(('/' || regexp_replace(category_path, '^/+|/+$', '', 'g') || '/'), '/4/248/') THEN 'Outlet' ELSE 'Regular' END) AS category,
    (CASE WHEN regexp_replace(utm_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(utm_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'undefined') THEN 'Orgânico/Direto' WHEN lower(regexp_replace(utm_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('insta', 'instagram', 'ig', 'crm-intagram', 'crmintagram', 'crm-inagram', 'crminagram', 'crminstagram') THEN 'Instagram' WHEN lower(regexp_replace(utm_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('whatsapp', 'crm-whatsapp', 'crmwhatsapp') THEN 'WhatsApp' WHEN lower(regexp_replace(utm_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('youtube', 'crm-youtube', 'crmyoutube', 'yc') THEN 'YouTube' WHEN lower(regexp_replace(utm_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('btg', 'btg360') THEN 'BTG360' WHEN lower(regexp_replace(utm_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('crm-venda', 'crmvenda', 'crm-vendas', 'crmvendas') THEN 'CRM-Vendas' ELSE regexp_replace(utm_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) AS channel,
    (CASE WHEN regexp_replace(utm_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(utm_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'undefined') THEN 'Orgânico/Direto' WHEN lower(regexp_replace(utm_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('insta', 'instagram', 'ig', 'crm-intagram', 'crmintagram', 'crm-inagram', 'crminagram', 'crminstagram') THEN 'Instagram' WHEN lower(regexp_replace(utm_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('whatsapp', 'crm-whatsapp', 'crmwhatsapp') THEN 'WhatsApp' WHEN lower(regexp_replace(utm_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('youtube', 'crm-youtube', 'crmyoutube', 'yc') THEN 'YouTube' WHEN lower(regexp_replace(utm_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('btg', 'btg360') THEN 'BTG360' WHEN lower(regexp_replace(utm_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('crm-venda', 'crmvenda', 'crm-vendas', 'crmvendas') THEN 'CRM-Vendas' ELSE regexp_replace(utm_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) AS medium,
    (CASE WHEN regexp_replace(coupon, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(coupon, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('', 'nan', 'None') THEN '' WHEN upper(regexp_replace(coupon, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('FRETE0', 'FRETE 0') THEN 'FRETE0' WHEN regexp_matches(regexp_replace(coupon, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '(?i)^bonifiq[0-9]') THEN 'BonifiQ ' || regexp_extract(regexp_replace(coupon, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+', 0) || '%' WHEN regexp_matches(regexp_replace(coupon, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '(?i)^produto[0-9]{4}-') THEN 'X (link produto)' ELSE upper(regexp_replace(coupon, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) END) AS coupon_group,
    coalesce(contains(lower(discount_names), 'c&g compre kit e cliente prime'), false) AS is_prime,
    quantity, list_price, CAST(list_price AS DECIMAL(19,6)) * CAST(quantity AS DECIMAL(19,6)) AS gross, line_total AS net,
    status, payment_method, installments, payment_value, shipping_value, state, city
  FROM conformed_lines WHERE NOT coalesce(contains(lower(status), 'cancel'), false)
),
costed AS (
  SELECT l.*, CAST(CASE WHEN (contains(upper(coalesce(l.sku, '')), 'BRINDESITE') OR contains(upper(coalesce(l.sku, '')), 'PRIMEA1') OR contains(upper(coalesce(l.sku, '')), 'PKM426-4') OR contains(upper(coalesce(l.sku, '')), 'MIMORA') OR contains(upper(coalesce(l.sku, '')), 'BSG-TESTER')) THEN CAST(0 AS DECIMAL(18,6)) WHEN b.override_cost IS NOT NULL AND l.is_prime AND l.day IN (6, 7) THEN coalesce(CASE WHEN b.override_cost IS NOT NULL THEN p.prime_cost END, b.override_cost) WHEN b.override_cost IS NOT NULL THEN b.override_cost WHEN l.category IN ('Kit/Duplinha', 'Atacado') AND b.promo_cost IS NOT NULL THEN b.promo_cost WHEN l.category IN ('Kit/Duplinha', 'Atacado') AND coalesce(c.has_kit, false) THEN c.kit_cost WHEN coalesce(c.has_stock, false) THEN c.stock_cost ELSE CAST(0 AS DECIMAL(18,6)) END AS DECIMAL(18,6)) AS unit_cost,
    CASE WHEN (contains(upper(coalesce(l.sku, '')), 'BRINDESITE') OR contains(upper(coalesce(l.sku, '')), 'PRIMEA1') OR contains(upper(coalesce(l.sku, '')), 'PKM426-4') OR contains(upper(coalesce(l.sku, '')), 'MIMORA') OR contains(upper(coalesce(l.sku, '')), 'BSG-TESTER')) THEN 'BRINDE' WHEN b.override_cost IS NOT NULL AND l.is_prime AND l.day IN (6, 7) THEN 'CT_PRIME' WHEN b.override_cost IS NOT NULL THEN 'CT_CONFIRMADO' WHEN l.category IN ('Kit/Duplinha', 'Atacado') AND b.promo_cost IS NOT NULL THEN 'PROMOMOS' WHEN l.category IN ('Kit/Duplinha', 'Atacado') AND coalesce(c.has_kit, false) THEN 'CUSTO_KITS' WHEN coalesce(c.has_stock, false) THEN 'ESTOQUE' ELSE 'SEM_CUSTO' END AS cost_source,
    (contains(upper(coalesce(l.sku, '')), 'BRINDESITE') OR contains(upper(coalesce(l.sku, '')), 'PRIMEA1') OR contains(upper(coalesce(l.sku, '')), 'PKM426-4') OR contains(upper(coalesce(l.sku, '')), 'MIMORA') OR contains(upper(coalesce(l.sku, '')), 'BSG-TESTER')) AS is_gift,
    coalesce(c.brand, '') AS brand
  FROM labelled l
  LEFT JOIN by_day b ON upper(l.sku) = b.sku_key AND l.day = b.day
  LEFT JOIN prime p ON upper(l.sku) = p.prime_key
  LEFT JOIN codes c ON l.sku = c.code
),
enriched AS (
  SELECT *, CAST(unit_cost AS DECIMAL(19,6)) * CAST(quantity AS DECIMAL(19,6)) AS cost FROM costed
),
skus AS (
  SELECT code AS sku, stock_cost AS unit_cost, available, brand FROM codes WHERE has_stock
),
brands AS (
  SELECT brand, CAST(sum(available) AS DECIMAL(18,6)) AS available FROM billing GROUP BY brand
)
