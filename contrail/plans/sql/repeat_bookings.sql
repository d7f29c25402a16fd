-- Per registered passenger, flights on which it holds more than 3 booking rows.
WITH f AS (SELECT "passengerId", "flightId", count(*) AS n FROM bookings GROUP BY 1, 2),
c AS (SELECT "passengerId", CAST(count(*) FILTER (WHERE n > 3) AS INT) AS k FROM f
      WHERE "passengerId" IS NOT NULL GROUP BY 1)
SELECT c."passengerId" AS "passenger1Id", k AS "numberOfFlightsTogether"
FROM c JOIN passengers p ON p."passengerId" = c."passengerId" WHERE k > 0
