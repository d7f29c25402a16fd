-- Each passenger's most frequent departure code, its count and share.
WITH c AS (SELECT "passengerId", "from" AS home, count(*) AS n FROM bookings
           WHERE "passengerId" IS NOT NULL AND "from" IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY "passengerId" ORDER BY n DESC, home) AS k,
             sum(n) OVER (PARTITION BY "passengerId") AS total FROM c)
SELECT "passengerId", home, n AS departures, CAST(n AS DOUBLE) / total AS share FROM r WHERE k = 1
