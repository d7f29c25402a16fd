-- Cohorts by first flight month and how many fly again k months later.
WITH a AS (
  SELECT DISTINCT "passengerId", date_trunc('month', (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(date AS DATE) END)) AS m FROM bookings
  WHERE "passengerId" IS NOT NULL AND (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(date AS DATE) END) IS NOT NULL
), c AS (SELECT "passengerId", min(m) AS c FROM a GROUP BY 1)
SELECT CAST(year(c) AS INT) AS cohort_year, CAST(month(c) AS INT) AS cohort_month,
       CAST((year(m) - year(c)) * 12 + month(m) - month(c) AS INT) AS "offset", count(*) AS passengers
FROM a JOIN c USING ("passengerId") GROUP BY 1, 2, 3
