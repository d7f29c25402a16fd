-- The 100 flights with the most distinct passengers.
WITH c AS (SELECT "flightId", count(DISTINCT "passengerId") AS passengers, count(*) AS rows
           FROM bookings WHERE "flightId" IS NOT NULL GROUP BY 1)
SELECT "flightId", passengers, rows, CAST(row_number() OVER (ORDER BY passengers DESC, "flightId") AS INT) AS rank
FROM c ORDER BY passengers DESC, "flightId" LIMIT 100
