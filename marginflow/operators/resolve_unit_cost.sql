-- Unit cost and cascade step of every non-cancelled line.
SELECT seq, CAST(unit_cost AS DOUBLE) AS unit_cost, cost_source FROM enriched
