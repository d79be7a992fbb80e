-- The P&L statement's six rows.
SELECT * FROM (
  SELECT 1 AS position, 'Receita Bruta' AS item, gross AS value, CAST(NULL AS DOUBLE) AS share FROM pnl_row
  UNION ALL SELECT 2, 'Descontos', discounts, CASE WHEN gross <> 0 THEN discounts / gross END FROM pnl_row
  UNION ALL SELECT 3, 'Receita Líquida', net, NULL FROM pnl_row
  UNION ALL SELECT 4, 'Custo Produtos', cost, CASE WHEN net <> 0 THEN cost / net END FROM pnl_row
  UNION ALL SELECT 5, '  → C&G Campanha', giveaway_cost, NULL FROM pnl_row
  UNION ALL SELECT 6, 'Lucro Bruto', profit, margin FROM pnl_row) s
