-- Stays of registered passengers, and how many stays of others overlap each.
WITH l AS (
  SELECT "passengerId", "flightId", "date", "from", "to" FROM bookings
  WHERE "passengerId" <> 1000 AND "flightId" IS NOT NULL AND "passengerId" IN (SELECT "passengerId" FROM passengers)
  QUALIFY row_number() OVER (PARTITION BY "passengerId", "flightId"
                             ORDER BY "date" NULLS FIRST, "from" NULLS FIRST, "to" NULLS FIRST) = 1
), legs AS (
  SELECT "passengerId", "flightId", "from", "to",
    CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast("date" AS DATE) END AS d
  FROM l WHERE "from" IS NOT NULL AND "to" IS NOT NULL
), stays AS (
  SELECT "passengerId", "flightId", "to" AS country, d AS arrived, lead(d) OVER w AS departed, lead("from") OVER w AS next
  FROM legs WHERE d IS NOT NULL WINDOW w AS (PARTITION BY "passengerId" ORDER BY d, "flightId")
  QUALIFY next = country
)
SELECT a."passengerId", a."flightId", a.country, a.arrived, a.departed, count(b."passengerId") AS others
FROM stays a LEFT JOIN stays b
  ON b.country = a.country AND b."passengerId" <> a."passengerId" AND b.arrived <= a.departed AND b.departed >= a.arrived
GROUP BY ALL
