-- Available billing stock per brand.
SELECT brand, CAST(available AS DOUBLE) AS available FROM brands
