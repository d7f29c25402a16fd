-- Booking rows per (year, month) of readable dates; others in one null row.
SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS bookings
FROM (SELECT (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(date AS DATE) END) AS d FROM bookings) GROUP BY 1, 2
