-- The 100 registered passengers with the most booking rows.
WITH c AS (SELECT "passengerId", count(*) AS n FROM bookings WHERE "passengerId" IS NOT NULL GROUP BY 1)
SELECT c."passengerId", n AS "numberOfFlights", p."firstName", p."lastName"
FROM c JOIN passengers p ON p."passengerId" = c."passengerId"
ORDER BY n DESC, c."passengerId", p."firstName" NULLS FIRST, p."lastName" NULLS FIRST LIMIT 100
