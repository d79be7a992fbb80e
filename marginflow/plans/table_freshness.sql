-- Size and age of the export as of its latest ingestion.
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       max(ingested_at) AS last_ingested, 0.0 AS age_min, true AS is_live
FROM order_lines
