-- Net, cost and profit of P&L lines by day of month.
SELECT CAST(day AS INTEGER) AS day, CAST(sum(net) AS DOUBLE) AS net, CAST(sum(cost) AS DOUBLE) AS cost,
       CAST(sum(net) - sum(cost) AS DOUBLE) AS profit
FROM enriched WHERE NOT is_gift GROUP BY day
