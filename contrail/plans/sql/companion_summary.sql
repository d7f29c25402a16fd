-- Regular companions per passenger and the closest one.
WITH m AS (SELECT DISTINCT "flightId", "passengerId" FROM bookings WHERE "passengerId" IS NOT NULL
                AND "passengerId" IN (SELECT "passengerId" FROM passengers WHERE "passengerId" IS NOT NULL)),
e AS (SELECT a."flightId", a."passengerId" AS p1, b."passengerId" AS p2 FROM m a JOIN m b
      ON a."flightId" IS NOT DISTINCT FROM b."flightId" AND a."passengerId" < b."passengerId"), c AS (SELECT p1, p2, count(*) AS n FROM e GROUP BY 1, 2 HAVING count(*) > 3),
b AS (SELECT p1 AS p, p2 AS q, n FROM c UNION ALL SELECT p2, p1, n FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY n DESC, q) AS k, count(*) OVER (PARTITION BY p) AS companions FROM b)
SELECT p AS "passengerId", CAST(companions AS INT) AS companions, q AS best_companion, n AS best_shared FROM r WHERE k = 1
