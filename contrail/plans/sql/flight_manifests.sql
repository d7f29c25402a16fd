-- Sorted distinct passengers of each flight.
SELECT "flightId", coalesce(list_sort(list(DISTINCT "passengerId") FILTER (WHERE "passengerId" IS NOT NULL)), []) AS "passengerIds",
       CAST(count(DISTINCT "passengerId") AS INT) AS passengers
FROM bookings GROUP BY 1
