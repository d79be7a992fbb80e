-- Latest billing cost per kit code.
SELECT code AS sku, CAST(kit_cost AS DOUBLE) AS unit_cost FROM codes WHERE has_kit
