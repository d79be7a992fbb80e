-- Channels compared over P&L lines.
SELECT channel, CAST(n AS DOUBLE) AS net, CAST(o AS BIGINT) AS orders, CAST(c AS DOUBLE) AS cost,
       CAST(n - c AS DOUBLE) AS profit, CASE WHEN n <> 0 THEN CAST(n - c AS DOUBLE) / CAST(n AS DOUBLE) END AS margin,
       CAST(n AS DOUBLE) / o AS ticket,
       CASE WHEN (SELECT sum(net) FROM enriched WHERE NOT is_gift) <> 0
            THEN CAST(n AS DOUBLE) / CAST((SELECT sum(net) FROM enriched WHERE NOT is_gift) AS DOUBLE) END AS share
FROM (SELECT channel, sum(net) AS n, sum(cost) AS c, count(DISTINCT order_id) AS o FROM enriched WHERE NOT is_gift GROUP BY channel) t
