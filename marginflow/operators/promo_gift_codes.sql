-- Gift codes of the promotion sheets.
SELECT DISTINCT sku_key FROM promo_data WHERE contains(sku_key, 'BRINDESITE')
