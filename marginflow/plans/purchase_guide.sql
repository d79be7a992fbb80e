-- The 30-day purchase guide.
SELECT sku, name, quantity, net, cost, profit, rate, projection, available, suggestion, cover, priority FROM guide
