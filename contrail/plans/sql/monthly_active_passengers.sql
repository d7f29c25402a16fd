-- Distinct passengers and rows per (year, month) of readable dates.
SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
       count(DISTINCT "passengerId") AS passengers, count(*) AS bookings
FROM (SELECT "passengerId", (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(date AS DATE) END) AS d FROM bookings)
WHERE d IS NOT NULL AND "passengerId" IS NOT NULL GROUP BY 1, 2
