-- Profit change by product and month, split into volume, price and cost.
, sums AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sku, CAST(sum(quantity) AS DOUBLE) AS q,
         CAST(sum(net) AS DOUBLE) AS n, CAST(sum(cost) AS DOUBLE) AS c
  FROM enriched WHERE NOT is_gift AND order_date IS NOT NULL GROUP BY 1, 2
), both_months AS (
  SELECT coalesce(a.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS month, coalesce(a.sku, b.sku) AS sku,
         coalesce(a.q, 0) AS q, coalesce(a.n, 0) AS n, coalesce(a.c, 0) AS c,
         coalesce(b.q, 0) AS q0, coalesce(b.n, 0) AS n0, coalesce(b.c, 0) AS c0
  FROM sums a FULL JOIN sums b ON a.sku = b.sku AND a.month = CAST(b.month + INTERVAL 1 MONTH AS DATE)
)
SELECT month, sku, n - c AS profit, n0 - c0 AS previous_profit,
       round(CASE WHEN q > 0 AND q0 > 0 THEN (q - q0) * (n0 - c0) / q0 ELSE n - c - (n0 - c0) END, 6) AS volume_effect,
       round(CASE WHEN q > 0 AND q0 > 0 THEN n - q * n0 / q0 ELSE 0 END, 6) AS price_effect,
       round(CASE WHEN q > 0 AND q0 > 0 THEN q * c0 / q0 - c ELSE 0 END, 6) AS cost_effect
FROM both_months WHERE month > (SELECT min(month) FROM sums) AND month <= (SELECT max(month) FROM sums)
