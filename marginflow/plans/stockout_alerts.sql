-- Products at urgent and high stock-out risk.
SELECT CAST(count(*) FILTER (WHERE priority = '🔴 URGENTE') AS BIGINT) AS urgent,
       CAST(count(*) FILTER (WHERE priority = '🟠 ALTA') AS BIGINT) AS high FROM guide
