-- The ten registered passengers with the most booking rows per flight year.
WITH r AS (
  SELECT "passengerId", CAST(year((CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(date AS DATE) END)) AS INT) AS year FROM bookings
), c AS (
  SELECT year, "passengerId", count(*) AS bookings FROM r
  WHERE year IS NOT NULL AND "passengerId" IS NOT NULL
    AND "passengerId" IN (SELECT "passengerId" FROM passengers WHERE "passengerId" IS NOT NULL)
  GROUP BY 1, 2
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY bookings DESC, "passengerId") AS INT) AS rank FROM c
)
SELECT year, rank, "passengerId", bookings FROM k WHERE rank <= 10
