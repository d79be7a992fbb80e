-- The bridge chart's five signed steps.
SELECT * FROM (
  SELECT 1 AS position, 'RB' AS step, gross AS value, 'absolute' AS measure FROM pnl_row
  UNION ALL SELECT 2, '-Descontos', -discounts, 'relative' FROM pnl_row
  UNION ALL SELECT 3, 'RL', net, 'total' FROM pnl_row
  UNION ALL SELECT 4, '-Custo', -cost, 'relative' FROM pnl_row
  UNION ALL SELECT 5, 'Lucro', profit, 'total' FROM pnl_row) s
