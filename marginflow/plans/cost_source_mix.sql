-- Lines, units, cost and net per cost-cascade step.
SELECT cost_source, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS DOUBLE) AS quantity,
       CAST(sum(cost) AS DOUBLE) AS cost, CAST(sum(net) AS DOUBLE) AS net
FROM enriched GROUP BY cost_source
