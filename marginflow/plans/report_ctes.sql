-- Report building blocks over report_lines (enriched lines, possibly narrowed to a
-- day range): the P&L row, per-order rows, product/brand/kit reports with their
-- margin benchmark, and the purchase guide.
pnl_row AS (
  SELECT CAST(coalesce(g, 0) AS DOUBLE) AS gross, CAST(coalesce(g, 0) - coalesce(n, 0) AS DOUBLE) AS discounts,
         CAST(coalesce(n, 0) AS DOUBLE) AS net, CAST(coalesce(c, 0) AS DOUBLE) AS cost,
         CAST(coalesce(ga, 0) AS DOUBLE) AS giveaway_cost, CAST(coalesce(n, 0) - coalesce(c, 0) AS DOUBLE) AS profit,
         CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE CAST(coalesce(n, 0) - coalesce(c, 0) AS DOUBLE) / CAST(n AS DOUBLE) END AS margin,
         CAST(o AS BIGINT) AS orders, CAST(coalesce(md, 1) AS INTEGER) AS n_days
  FROM (SELECT sum(gross) FILTER (WHERE NOT is_gift) AS g, sum(net) FILTER (WHERE NOT is_gift) AS n,
               sum(cost) FILTER (WHERE NOT is_gift) AS c,
               sum(cost) FILTER (WHERE NOT is_gift AND net = 0 AND cost > 0) AS ga,
               count(DISTINCT order_id) AS o, max(day) FILTER (WHERE NOT is_gift) AS md
        FROM report_lines) t
),
category_rank AS (
  SELECT order_id, category,
         row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, category) AS rn
  FROM report_lines GROUP BY order_id, category
),
order_rows AS (
  SELECT o.*, r.category AS main_category FROM (
    SELECT order_id,
           arg_min(order_date, seq) FILTER (WHERE order_date IS NOT NULL) AS order_date,
           arg_min(state, seq) FILTER (WHERE state IS NOT NULL) AS state,
           arg_min(status, seq) FILTER (WHERE status IS NOT NULL) AS status,
           CAST(arg_min(payment_value, seq) FILTER (WHERE payment_value IS NOT NULL) AS DOUBLE) AS payment_value,
           arg_min(payment_method, seq) FILTER (WHERE payment_method IS NOT NULL) AS payment_method,
           CAST(arg_min(installments, seq) FILTER (WHERE installments IS NOT NULL) AS INTEGER) AS installments,
           arg_min(channel, seq) FILTER (WHERE channel IS NOT NULL) AS channel,
           arg_min(medium, seq) FILTER (WHERE medium IS NOT NULL) AS medium,
           arg_min(coupon_group, seq) FILTER (WHERE coupon_group IS NOT NULL) AS coupon_group,
           CAST(sum(shipping_value) AS DOUBLE) AS shipping_value, CAST(sum(quantity) AS DOUBLE) AS items,
           CAST(sum(gross) AS DOUBLE) AS gross, CAST(sum(net) AS DOUBLE) AS net, CAST(sum(cost) AS DOUBLE) AS cost,
           CAST(sum(net) - sum(cost) AS DOUBLE) AS profit,
           CASE WHEN sum(net) = 0 THEN 0.0 ELSE CAST(sum(net) - sum(cost) AS DOUBLE) / CAST(sum(net) AS DOUBLE) END AS margin
    FROM report_lines GROUP BY order_id) o
  JOIN category_rank r ON r.order_id = o.order_id AND r.rn = 1
),
product_base AS (
  SELECT sku, sku_name, category, brand, sum(quantity) AS q, sum(gross) AS g, sum(net) AS n, sum(cost) AS c,
         CASE WHEN sum(net) = 0 THEN 0.0 ELSE CAST(sum(net) - sum(cost) AS DOUBLE) / CAST(sum(net) AS DOUBLE) END AS margin
  FROM report_lines WHERE NOT is_gift GROUP BY sku, sku_name, category, brand
),
product_bench AS (
  SELECT CAST(count(*) AS INTEGER) AS bn, sum(CAST(CAST(margin AS VARCHAR) AS DECIMAL(24,12))) AS bs
  FROM product_base WHERE n > 0
),
product_report AS (
  SELECT p.sku, p.sku_name, p.category, p.brand, CAST(p.q AS DOUBLE) AS quantity, CAST(p.g AS DOUBLE) AS gross,
         CAST(p.n AS DOUBLE) AS net, CAST(p.c AS DOUBLE) AS cost, CAST(p.n - p.c AS DOUBLE) AS profit, p.margin,
         CAST(coalesce(round_even(s.available, 0), 0) AS BIGINT) AS stock,
         CASE WHEN p.n - p.c <= 0 THEN '⚠️ Revisar'
              WHEN b.bn > 0 AND CAST(CAST(p.margin AS VARCHAR) AS DECIMAL(24,12)) * b.bn >= b.bs THEN '✅ Replicar'
              ELSE '📊 Manter' END AS action
  FROM product_base p LEFT JOIN skus s ON p.sku = s.sku, product_bench b
),
brand_base AS (
  SELECT brand, sum(quantity) AS q, sum(net) AS n, sum(cost) AS c,
         CASE WHEN sum(net) = 0 THEN 0.0 ELSE CAST(sum(net) - sum(cost) AS DOUBLE) / CAST(sum(net) AS DOUBLE) END AS margin
  FROM report_lines WHERE NOT is_gift GROUP BY brand
),
brand_bench AS (
  SELECT CAST(count(*) AS INTEGER) AS bn, sum(CAST(CAST(margin AS VARCHAR) AS DECIMAL(24,12))) AS bs
  FROM brand_base WHERE n > 0
),
brand_report AS (
  SELECT p.brand, CAST(p.q AS DOUBLE) AS quantity, CAST(p.n AS DOUBLE) AS net, CAST(p.c AS DOUBLE) AS cost,
         CAST(p.n - p.c AS DOUBLE) AS profit, p.margin,
         CAST(coalesce(round_even(s.available, 0), 0) AS BIGINT) AS stock,
         CASE WHEN p.n - p.c <= 0 THEN '⚠️ Revisar'
              WHEN b.bn > 0 AND CAST(CAST(p.margin AS VARCHAR) AS DECIMAL(24,12)) * b.bn >= b.bs THEN '✅ Ampliar'
              ELSE '📊 Manter' END AS action
  FROM brand_base p LEFT JOIN brands s ON p.brand = s.brand, brand_bench b
),
kit_base AS (
  SELECT sku, sku_name, sum(quantity) AS q, sum(net) AS n, sum(cost) AS c,
         CASE WHEN sum(net) = 0 THEN 0.0 ELSE CAST(sum(net) - sum(cost) AS DOUBLE) / CAST(sum(net) AS DOUBLE) END AS margin
  FROM report_lines WHERE NOT is_gift AND category IN ('Kit/Duplinha', 'Atacado') GROUP BY sku, sku_name
),
kit_bench AS (
  SELECT CAST(count(*) AS INTEGER) AS bn, sum(CAST(CAST(margin AS VARCHAR) AS DECIMAL(24,12))) AS bs
  FROM kit_base WHERE n > 0
),
kit_report AS (
  SELECT p.sku, p.sku_name, CAST(p.q AS DOUBLE) AS quantity, CAST(p.n AS DOUBLE) AS net, CAST(p.c AS DOUBLE) AS cost,
         CAST(p.n - p.c AS DOUBLE) AS profit, p.margin,
         CAST(coalesce(round_even(s.available, 0), 0) AS BIGINT) AS stock,
         CASE WHEN p.n - p.c <= 0 THEN '⚠️ Revisar'
              WHEN b.bn > 0 AND CAST(CAST(p.margin AS VARCHAR) AS DECIMAL(24,12)) * b.bn >= b.bs THEN '✅ Replicar'
              ELSE '📊 Manter' END AS action
  FROM kit_base p LEFT JOIN skus s ON p.sku = s.sku, kit_bench b
),
guide_days AS (
  SELECT greatest(coalesce(max(day) FILTER (WHERE NOT is_gift), 1), 1) AS nd FROM report_lines
),
guide_base AS (
  SELECT g.sku, g.name, g.q, g.n, g.c, d.nd, coalesce(s.available, CAST(0 AS DECIMAL(18,6))) AS available,
         CAST(coalesce(s.available, 0) AS DECIMAL(38,6)) * d.nd AS num
  FROM (SELECT sku, arg_min(sku_name, seq) AS name, sum(quantity) AS q, sum(net) AS n, sum(cost) AS c
        FROM report_lines WHERE NOT is_gift GROUP BY sku HAVING sum(quantity) > 0) g
  LEFT JOIN skus s ON g.sku = s.sku, guide_days d
),
guide_q0 AS (
  SELECT *, CAST(floor(CAST(num AS DOUBLE) / CAST(q AS DOUBLE)) AS DECIMAL(38,0)) AS q0 FROM guide_base
),
guide_q1 AS (
  SELECT *, q0 - CASE WHEN num - q0 * q < 0 THEN 1 ELSE 0 END + CASE WHEN num - q0 * q >= q THEN 1 ELSE 0 END AS q1
  FROM guide_q0
),
guide AS (
  SELECT sku, name, CAST(q AS DOUBLE) AS quantity, CAST(n AS DOUBLE) AS net, CAST(c AS DOUBLE) AS cost,
         CAST(n - c AS DOUBLE) AS profit, CAST(q AS DOUBLE) / nd AS rate, CAST(q AS DOUBLE) / nd * 30 AS projection,
         CAST(available AS DOUBLE) AS available,
         greatest(CAST(q AS DOUBLE) / nd * 30 - CAST(available AS DOUBLE), 0.0) AS suggestion,
         cover,
         CASE WHEN n - c > 100 AND cover < 7 THEN '🔴 URGENTE'
              WHEN cover < 7 OR (n - c > 50 AND cover < 14) THEN '🟠 ALTA'
              WHEN cover < 14 THEN '🟡 MÉDIA' ELSE '🟢 OK' END AS priority
  FROM (SELECT *, CAST(q1 + CASE WHEN (num - q1 * q) * 2 > q THEN 1
                                  WHEN (num - q1 * q) * 2 = q AND q1 % 2 <> 0 THEN 1 ELSE 0 END AS BIGINT) AS cover
        FROM guide_q1) x
)
