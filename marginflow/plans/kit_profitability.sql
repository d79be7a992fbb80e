-- Profitability of kits and wholesale packs (net > 0).
SELECT sku, sku_name, quantity, net, cost, profit, margin, stock, action FROM kit_report WHERE net > 0
