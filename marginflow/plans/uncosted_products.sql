-- Products sold without any cost.
SELECT sku, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS DOUBLE) AS quantity, CAST(sum(net) AS DOUBLE) AS net,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM enriched WHERE NOT is_gift AND cost_source = 'SEM_CUSTO' GROUP BY sku
