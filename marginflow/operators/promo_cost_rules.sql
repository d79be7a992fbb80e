-- Dated promotion costs with a positive cost.
SELECT seq, sheet_id, sku_key, validity, CAST(unit_cost AS DOUBLE) AS unit_cost FROM promos
