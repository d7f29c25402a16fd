-- Flights per manifest size and the pair rows they expand to.
WITH s AS (SELECT "flightId", CAST(count(DISTINCT "passengerId") AS INT) AS n FROM bookings GROUP BY 1)
SELECT n AS passengers, count(*) AS flights, CAST(count(*) * n * (n - 1) / 2 AS BIGINT) AS pair_rows FROM s GROUP BY 1
