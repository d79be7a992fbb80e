-- The 15 brands with the highest net revenue.
SELECT CAST(row_number() OVER (ORDER BY net DESC, brand) AS INTEGER) AS rank, brand, net, profit, margin, action
FROM brand_report WHERE net > 0 ORDER BY rank LIMIT 15
