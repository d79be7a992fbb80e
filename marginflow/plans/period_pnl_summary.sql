-- P&L of the period's lines (days 10 to 20, see period_lines.sql).
SELECT 10 AS lo, 20 AS hi, * FROM pnl_row
