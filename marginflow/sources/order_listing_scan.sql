-- One row per listed order id.
SELECT seq, CAST(i - 1 AS INTEGER) AS position, page, fetched_at, e.orderId AS order_id, paging.total AS advertised_total
FROM (SELECT seq, page, fetched_at, paging, unnest(list) AS e, generate_subscripts(list, 1) AS i FROM listing_pages) t
