-- Passengers per exact number of booking rows.
SELECT n AS bookings, count(*) AS passengers
FROM (SELECT "passengerId", count(*) AS n FROM bookings WHERE "passengerId" IS NOT NULL GROUP BY 1) GROUP BY 1
