-- Pairs sharing more than 3 flights with first and last valid shared date.
WITH m AS (SELECT DISTINCT "flightId", "passengerId" FROM bookings WHERE "passengerId" IS NOT NULL
                AND "passengerId" IN (SELECT "passengerId" FROM passengers WHERE "passengerId" IS NOT NULL)),
e AS (SELECT a."flightId", a."passengerId" AS p1, b."passengerId" AS p2 FROM m a JOIN m b
      ON a."flightId" IS NOT DISTINCT FROM b."flightId" AND a."passengerId" < b."passengerId"), r AS (SELECT "flightId", {'date': "date", 'from': "from", 'to': "to"} AS rep FROM (
  SELECT *, row_number() OVER (PARTITION BY "flightId" ORDER BY "date" NULLS FIRST, "from" NULLS FIRST, "to" NULLS FIRST) AS k
  FROM bookings) WHERE k = 1),
x AS (SELECT p1, p2, (CASE WHEN regexp_full_match(rep."date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(rep."date" AS DATE) END) AS d FROM e JOIN r ON e."flightId" IS NOT DISTINCT FROM r."flightId")
SELECT p1 AS "passenger1Id", p2 AS "passenger2Id", CAST(count(*) AS INT) AS "numberOfFlightsTogether",
       min(d) AS "From", max(d) AS "To"
FROM x GROUP BY 1, 2 HAVING count(*) > 3
