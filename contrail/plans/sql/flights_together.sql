-- Pairs of registered passengers sharing more than 3 flights.
WITH m AS (SELECT DISTINCT "flightId", "passengerId" FROM bookings WHERE "passengerId" IS NOT NULL
                AND "passengerId" IN (SELECT "passengerId" FROM passengers WHERE "passengerId" IS NOT NULL)),
e AS (SELECT a."flightId", a."passengerId" AS p1, b."passengerId" AS p2 FROM m a JOIN m b
      ON a."flightId" IS NOT DISTINCT FROM b."flightId" AND a."passengerId" < b."passengerId")
SELECT p1 AS "passenger1Id", p2 AS "passenger2Id", count(*) AS "numberOfFlightsTogether"
FROM e GROUP BY 1, 2 HAVING count(*) > 3
