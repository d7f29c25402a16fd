-- Fewest legs between every pair of codes linked by booked routes.
WITH RECURSIVE e AS (
  SELECT DISTINCT "from" AS a, "to" AS b FROM bookings WHERE "from" IS NOT NULL AND "to" IS NOT NULL AND "from" <> "to"
), n AS (SELECT count(*) AS k FROM (SELECT a FROM e UNION SELECT b FROM e)),
r(origin, destination, legs) AS (
  SELECT a, b, 1 FROM e
  UNION
  SELECT r.origin, e.b, r.legs + 1 FROM r JOIN e ON e.a = r.destination
  WHERE r.origin <> e.b AND r.legs < (SELECT k FROM n)
)
SELECT origin, destination, CAST(min(legs) AS INT) AS legs FROM r GROUP BY 1, 2
