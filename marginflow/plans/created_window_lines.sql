-- Export lines created in the month to date, as of the latest creation time.
SELECT seq, order_id, created_ts FROM conformed_lines
WHERE created_ts BETWEEN (SELECT date_trunc('month', max(created_ts)) FROM conformed_lines)
                     AND (SELECT max(created_ts) FROM conformed_lines)
