-- P&L per local calendar month of the order date.
SELECT month, CAST(coalesce(g, 0) AS DOUBLE) AS gross, CAST(coalesce(g, 0) - coalesce(n, 0) AS DOUBLE) AS discounts, CAST(coalesce(n, 0) AS DOUBLE) AS net, CAST(coalesce(c, 0) AS DOUBLE) AS cost, CAST(coalesce(ga, 0) AS DOUBLE) AS giveaway_cost, CAST(coalesce(n, 0) - coalesce(c, 0) AS DOUBLE) AS profit, CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE CAST(coalesce(n, 0) - coalesce(c, 0) AS DOUBLE) / CAST(n AS DOUBLE) END AS margin, CAST(o AS BIGINT) AS orders, CAST(coalesce(md, 1) AS INTEGER) AS n_days
FROM (SELECT sum(gross) FILTER (WHERE NOT is_gift) AS g, sum(net) FILTER (WHERE NOT is_gift) AS n, sum(cost) FILTER (WHERE NOT is_gift) AS c, sum(cost) FILTER (WHERE NOT is_gift AND net = 0 AND cost > 0) AS ga, count(DISTINCT order_id) AS o, max(day) FILTER (WHERE NOT is_gift) AS md, CAST(date_trunc('month', order_date) AS DATE) AS month FROM enriched WHERE order_date IS NOT NULL GROUP BY CAST(date_trunc('month', order_date) AS DATE)) t
