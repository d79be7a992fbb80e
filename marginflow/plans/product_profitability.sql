-- Profitability per product with stock and action.
SELECT sku, sku_name, category, brand, quantity, gross, net, cost, profit, margin, stock, action FROM product_report
