-- One row per qualifying pair and shared flight with route and date.
WITH m AS (SELECT DISTINCT "flightId", "passengerId" FROM bookings WHERE "passengerId" IS NOT NULL
                AND "passengerId" IN (SELECT "passengerId" FROM passengers WHERE "passengerId" IS NOT NULL)),
e AS (SELECT a."flightId", a."passengerId" AS p1, b."passengerId" AS p2 FROM m a JOIN m b
      ON a."flightId" IS NOT DISTINCT FROM b."flightId" AND a."passengerId" < b."passengerId"), r AS (SELECT "flightId", {'date': "date", 'from': "from", 'to': "to"} AS rep FROM (
  SELECT *, row_number() OVER (PARTITION BY "flightId" ORDER BY "date" NULLS FIRST, "from" NULLS FIRST, "to" NULLS FIRST) AS k
  FROM bookings) WHERE k = 1),
c AS (SELECT p1, p2, count(*) AS n FROM e GROUP BY 1, 2 HAVING count(*) > 3)
SELECT e.p1 AS "passenger1Id", e.p2 AS "passenger2Id", CAST(c.n AS INT) AS "numberOfFlightsTogether",
       r.rep."from" AS "From", r.rep."to" AS "To", (CASE WHEN regexp_full_match(r.rep."date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(r.rep."date" AS DATE) END) AS "Date"
FROM e JOIN c ON e.p1 = c.p1 AND e.p2 = c.p2 JOIN r ON e."flightId" IS NOT DISTINCT FROM r."flightId"
