-- Creation instant (UTC), São Paulo date and day of month of every export line.
SELECT seq, created_ts, order_date, CAST(day AS INTEGER) AS day FROM conformed_lines
