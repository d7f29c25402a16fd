-- Fewest legs between every pair of codes linked by the routes booked in one month.
WITH RECURSIVE dated AS (
  SELECT "from" AS a, "to" AS b,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(date AS DATE) END AS d
  FROM bookings WHERE "from" <> "to"
), e AS (
  SELECT DISTINCT CAST(year(d) AS INT) AS y, CAST(month(d) AS INT) AS m, a, b FROM dated WHERE d IS NOT NULL
), n AS (SELECT count(*) AS k FROM (SELECT a FROM e UNION SELECT b FROM e)),
r(y, m, origin, destination, legs) USING KEY (y, m, origin, destination) AS (
  SELECT y, m, a, b, 1 FROM e
  UNION
  SELECT r.y, r.m, r.origin, e.b, r.legs + 1
  FROM r JOIN e ON e.y = r.y AND e.m = r.m AND e.a = r.destination
  LEFT JOIN recurring.r AS known ON known.y = r.y AND known.m = r.m AND known.origin = r.origin AND known.destination = e.b
  WHERE r.origin <> e.b AND known.legs IS NULL
)
SELECT y AS year, m AS month, origin, destination, CAST(legs AS INT) AS legs FROM r
