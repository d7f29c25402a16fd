-- Rows, distinct flights and distinct passengers per (from, to).
SELECT "from", "to", count(*) AS bookings, count(DISTINCT "flightId") AS flights,
       count(DISTINCT "passengerId") AS passengers
FROM bookings GROUP BY 1, 2
