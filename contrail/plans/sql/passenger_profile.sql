-- One summary row per flying passenger.
WITH b AS (SELECT *, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(date AS DATE) END) AS d FROM bookings WHERE "passengerId" IS NOT NULL),
codes AS (
  SELECT "passengerId", "from" AS c FROM b WHERE "from" IS NOT NULL
  UNION SELECT "passengerId", "to" FROM b WHERE "to" IS NOT NULL
),
cc AS (SELECT "passengerId", CAST(count(*) AS INT) AS countries FROM codes GROUP BY 1),
per AS (SELECT "passengerId", count(*) AS bookings, count(DISTINCT "flightId") AS flights,
               min(d) AS first_date, max(d) AS last_date FROM b GROUP BY 1)
SELECT per."passengerId", bookings, flights, CAST(coalesce(countries, 0) AS INT) AS countries, first_date, last_date,
       per."passengerId" IN (SELECT "passengerId" FROM passengers WHERE "passengerId" IS NOT NULL) AS registered
FROM per LEFT JOIN cc USING ("passengerId")
