-- Orders and net revenue by payment method.
SELECT payment_method, CAST(count(*) AS BIGINT) AS orders, CAST(sum(CAST(net AS DECIMAL(38,6))) AS DOUBLE) AS net
FROM order_rows GROUP BY payment_method
