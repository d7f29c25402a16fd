-- Registered ids with no booking.
SELECT "passengerId", CAST(count(*) AS INT) AS register_rows FROM passengers
WHERE "passengerId" IS NOT NULL
  AND "passengerId" NOT IN (SELECT "passengerId" FROM bookings WHERE "passengerId" IS NOT NULL)
GROUP BY 1
