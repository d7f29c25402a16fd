-- Booking ids missing from the register.
SELECT "passengerId", count(*) AS bookings, count(DISTINCT "flightId") AS flights, min(seq) AS first_seq
FROM bookings WHERE "passengerId" IS NOT NULL
  AND "passengerId" NOT IN (SELECT "passengerId" FROM passengers WHERE "passengerId" IS NOT NULL)
GROUP BY 1
