-- The product stock dimension of the billing warehouse.
SELECT sku, CAST(unit_cost AS DOUBLE) AS unit_cost, CAST(available AS DOUBLE) AS available, brand FROM skus
