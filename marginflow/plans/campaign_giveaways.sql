-- Free P&L lines that still carry a cost.
SELECT seq, order_id, sku, CAST(quantity AS DOUBLE) AS quantity, CAST(cost AS DOUBLE) AS cost
FROM enriched WHERE NOT is_gift AND net = 0 AND cost > 0
