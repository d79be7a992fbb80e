-- Projected against actual units of the 30 days after each past month.
, sold AS (
  SELECT sku, order_date, quantity, day FROM enriched WHERE NOT is_gift AND order_date IS NOT NULL
), months AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, max(day) AS n_days FROM sold GROUP BY 1
), tested AS (
  SELECT *, last_day(month) AS ends FROM months
  WHERE last_day(month) + 30 <= (SELECT max(order_date) FROM sold)
), sums AS (
  SELECT t.month, s.sku, t.n_days,
         CAST(coalesce(sum(s.quantity) FILTER (WHERE s.order_date <= t.ends), 0) AS DOUBLE) AS quantity,
         CAST(coalesce(sum(s.quantity) FILTER (WHERE s.order_date > t.ends), 0) AS DOUBLE) AS actual
  FROM tested t JOIN sold s ON s.order_date BETWEEN t.month AND t.ends + 30 GROUP BY 1, 2, 3
)
SELECT month, sku, quantity, quantity / n_days * 30 AS projection, actual, quantity / n_days * 30 - actual AS error
FROM sums WHERE quantity > 0 OR actual > 0
