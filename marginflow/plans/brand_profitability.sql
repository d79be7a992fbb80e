-- Profitability per brand (net > 0) with brand stock and action.
SELECT brand, quantity, net, cost, profit, margin, stock, action FROM brand_report WHERE net > 0
