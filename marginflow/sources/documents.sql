-- Landed order documents classified (reason is null for good ones) with their
-- order-level values, in DuckDB SQL.  Expects the order_docs view.
docs_classified AS (
  SELECT seq, landed_at, doc,
    CASE WHEN doc IS NULL OR NOT coalesce(json_valid(doc), false) OR regexp_replace(doc, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' THEN 'unparseable'
         WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(doc, '$.orderId'), '') <> 'VARCHAR' OR regexp_replace(json_extract_string(doc, '$.orderId'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' THEN 'no_order_id'
    END AS reason
  FROM order_docs
),
good_docs AS (
  SELECT seq, landed_at, doc, json_extract_string(doc, '$.orderId') AS order_id, (CASE WHEN regexp_matches(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') AND regexp_matches(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN (CASE WHEN regexp_matches(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') AND ((CASE WHEN (length(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) >= 16 AND substr(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 11, 1) IN ('T', ' ')) THEN CAST(substr(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 12, 2) AS INTEGER) ELSE 0 END) < 24 AND (CASE WHEN (length(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) >= 16 AND substr(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 11, 1) IN ('T', ' ')) THEN CAST(substr(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 15, 2) AS INTEGER) ELSE 0 END) < 60 AND (CASE WHEN (length(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) >= 16 AND substr(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 11, 1) IN ('T', ' ')) AND substr(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 17, 1) = ':' THEN CAST(substr(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 18, 2) AS INTEGER) ELSE 0 END) < 60) THEN CAST(TRY_CAST(substr(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 1, 10) AS DATE) AS TIMESTAMP) + to_hours((CASE WHEN (length(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) >= 16 AND substr(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 11, 1) IN ('T', ' ')) THEN CAST(substr(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 12, 2) AS INTEGER) ELSE 0 END)) + to_minutes((CASE WHEN (length(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) >= 16 AND substr(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 11, 1) IN ('T', ' ')) THEN CAST(substr(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 15, 2) AS INTEGER) ELSE 0 END)) + to_seconds((CASE WHEN (length(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) >= 16 AND substr(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 11, 1) IN ('T', ' ')) AND substr(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 17, 1) = ':' THEN CAST(substr(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 18, 2) AS INTEGER) ELSE 0 END)) + to_microseconds(CAST(rpad(left(regexp_extract(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\.([0-9]+)', 1), 6), 6, '0') AS INTEGER)) - to_minutes((CASE WHEN regexp_extract(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(regexp_extract(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '(Z|[+-][0-9]{2}:[0-9]{2})$', 1), 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '(Z|[+-][0-9]{2}:[0-9]{2})$', 1), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '(Z|[+-][0-9]{2}:[0-9]{2})$', 1), 5, 2) AS INTEGER)) END)) WHEN regexp_matches(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$') AND (CAST(string_split(coalesce(string_split(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ' ')[2], '0:00'), ':')[1] AS INTEGER) < 24 AND CAST(string_split(coalesce(string_split(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ' ')[2], '0:00'), ':')[2] AS INTEGER) < 60 AND coalesce(CAST(string_split(coalesce(string_split(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ' ')[2], '0:00'), ':')[3] AS INTEGER), 0) < 60) THEN CAST(coalesce(TRY_CAST(string_split(string_split(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ' ')[1], '/')[3] || '-' || lpad(string_split(string_split(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ' ')[1], '/')[1], 2, '0') || '-' || lpad(string_split(string_split(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ' ')[1], '/')[2], 2, '0') AS DATE), TRY_CAST(string_split(string_split(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ' ')[1], '/')[3] || '-' || lpad(string_split(string_split(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ' ')[1], '/')[2], 2, '0') || '-' || lpad(string_split(string_split(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ' ')[1], '/')[1], 2, '0') AS DATE)) AS TIMESTAMP) + to_hours(CAST(string_split(coalesce(string_split(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ' ')[2], '0:00'), ':')[1] AS INTEGER)) + to_minutes(CAST(string_split(coalesce(string_split(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ' ')[2], '0:00'), ':')[2] AS INTEGER)) + to_seconds(coalesce(CAST(string_split(coalesce(string_split(regexp_replace(json_extract_string(doc, '$.creationDate'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ' ')[2], '0:00'), ':')[3] AS INTEGER), 0)) END) END) AS created_ts
  FROM docs_classified WHERE reason IS NULL
),
doc_totals AS (
  SELECT seq, order_id, coalesce(json_extract_string(doc, '$.status'), '') AS status,
    CAST(coalesce(TRY_CAST(json_extract_string(doc, '$.value') AS DECIMAL(20,2)), 0) / 100 AS DOUBLE) AS order_value,
    coalesce(json_extract_string(doc, '$.paymentData.transactions[0].payments[0].paymentSystemName'), '') AS payment_method,
    CAST(coalesce(TRY_CAST(json_extract_string(doc, '$.paymentData.transactions[0].payments[0].installments') AS INTEGER), 1) AS INTEGER) AS installments,
    CAST(coalesce(TRY_CAST((SELECT sum(coalesce(TRY_CAST(v AS DECIMAL(20,2)), 0)) FROM unnest(json_extract_string(doc, '$.paymentData.transactions[0].payments[*].value')) u(v)) AS DECIMAL(20,2)), 0) / 100 AS DOUBLE) AS payment_value,
    CAST(coalesce(TRY_CAST(json_extract_string(list_filter(json_extract(doc, '$.totals[*]'), lambda e: json_extract_string(e, '$.id') = 'Shipping')[1], '$.value') AS DECIMAL(20,2)), 0) / 100 AS DOUBLE) AS shipping_value,
    CAST(coalesce(TRY_CAST(json_extract_string(list_filter(json_extract(doc, '$.totals[*]'), lambda e: json_extract_string(e, '$.id') = 'Discounts')[1], '$.value') AS DECIMAL(20,2)), 0) / 100 AS DOUBLE) AS discounts,
    coalesce(array_to_string(list_transform(json_extract(doc, '$.ratesAndBenefitsData.rateAndBenefitsIdentifiers[*]'),
             lambda r: coalesce(json_extract_string(r, '$.name'), '')), '; '), '') AS promotions,
    coalesce(json_extract_string(doc, '$.marketingData.coupon'), '') AS coupon,
    coalesce(json_extract_string(doc, '$.marketingData.utmSource'), '') AS utm_source,
    coalesce(json_extract_string(doc, '$.marketingData.utmMedium'), '') AS utm_medium,
    coalesce(json_extract_string(doc, '$.marketingData.utmCampaign'), '') AS utm_campaign,
    coalesce(json_extract_string(doc, '$.shippingData.address.state'), '') AS state,
    coalesce(json_extract_string(doc, '$.shippingData.address.city'), '') AS city,
    CAST(coalesce(json_array_length(doc, '$.items'), 0) AS INTEGER) AS n_items
  FROM good_docs
)
,
doc_items AS (
  SELECT d.seq, d.landed_at, d.doc, d.order_id, d.created_ts, unnest(json_extract(d.doc, '$.items[*]')) AS it,
         CAST(generate_subscripts(json_extract(d.doc, '$.items[*]'), 1) - 1 AS INTEGER) AS item_pos
  FROM good_docs d
),
doc_lines AS (
  SELECT i.seq, i.item_pos, i.order_id,
    CASE WHEN i.created_ts IS NOT NULL THEN strftime(i.created_ts, '%Y-%m-%d %H:%M:%S') || 'Z'
         ELSE coalesce(json_extract_string(i.doc, '$.creationDate'), '') END AS created_raw,
    t.status,
    CASE WHEN json_extract_string(it, '$.refId') IS NULL OR json_extract_string(it, '$.refId') = '' THEN coalesce(json_extract_string(it, '$.sellerSku'), '') ELSE json_extract_string(it, '$.refId') END AS sku,
    coalesce(json_extract_string(it, '$.name'), '') AS sku_name,
    coalesce(array_to_string(json_extract_string(it, '$.categoryIds[*]'), '/'), '') AS category_path,
    CAST(coalesce(TRY_CAST(json_extract_string(it, '$.quantity') AS INTEGER), 1) AS INTEGER) AS quantity,
    CAST(coalesce(TRY_CAST(json_extract_string(it, '$.price') AS DECIMAL(20,2)), 0) / 100 AS DOUBLE) AS list_price,
    CAST(coalesce(TRY_CAST(json_extract_string(it, '$.sellingPrice') AS DECIMAL(20,2)), 0) / 100 AS DOUBLE) AS selling_price,
    CAST(coalesce(TRY_CAST(json_extract_string(it, '$.sellingPrice') AS DECIMAL(20,2)), 0) * CAST(coalesce(TRY_CAST(json_extract_string(it, '$.quantity') AS INTEGER), 1) AS INTEGER) / 100 AS DOUBLE) AS line_total,
    t.payment_value, t.shipping_value, t.order_value, t.discounts, t.promotions, t.coupon, t.payment_method,
    t.installments, t.utm_source, t.utm_medium, t.utm_campaign, t.state, t.city, i.landed_at, i.created_ts
  FROM doc_items i JOIN doc_totals t ON i.seq = t.seq
)
