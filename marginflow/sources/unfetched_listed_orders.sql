-- Listed orders whose document never landed as a good document.
SELECT l.order_id, CAST(count(*) AS BIGINT) AS listings, min(l.fetched_at) AS first_fetched,
       arg_max(l.advertised_total, l.seq) AS last_advertised_total
FROM (SELECT seq, fetched_at, paging.total AS advertised_total, unnest(list).orderId AS order_id FROM listing_pages) l
WHERE l.order_id IS NOT NULL AND regexp_replace(l.order_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> ''
  AND l.order_id NOT IN (SELECT order_id FROM good_docs)
GROUP BY l.order_id
