-- P&L over the report lines: sums over non-gift lines, orders over all lines.
SELECT * FROM pnl_row
