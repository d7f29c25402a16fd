-- Every pair of distinct passengers on the same flight.
WITH m AS (SELECT DISTINCT "flightId", "passengerId" FROM bookings WHERE "passengerId" IS NOT NULL),
e AS (SELECT a."flightId", a."passengerId" AS p1, b."passengerId" AS p2 FROM m a JOIN m b
      ON a."flightId" IS NOT DISTINCT FROM b."flightId" AND a."passengerId" < b."passengerId")
SELECT "flightId", p1 AS "passenger1Id", p2 AS "passenger2Id" FROM e
