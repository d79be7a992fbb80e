-- Enriched lines kept by the period slider for days 10 to 20: nothing is
-- filtered when there are fewer than two P&L days or 10 and 20 are the first and
-- last of them; otherwise every line, gifts included, with 10 <= day <= 20.
enriched_period AS (
  SELECT e.* FROM enriched e,
         (SELECT count(DISTINCT day) AS n, min(day) AS lo, max(day) AS hi FROM enriched WHERE NOT is_gift) d
  WHERE d.n < 2 OR (d.lo = 10 AND d.hi = 20) OR e.day BETWEEN 10 AND 20
)
