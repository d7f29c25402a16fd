-- Passenger-flight combinations on two or more rows.
SELECT "passengerId", "flightId", count(*) AS rows,
       CAST(count(DISTINCT ("from", "to", "date")) AS INT) AS distinct_rows
FROM bookings GROUP BY 1, 2 HAVING count(*) >= 2
