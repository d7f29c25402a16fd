-- Booking rows per month taken as the second '-'-separated piece of the date.
SELECT CASE WHEN strpos(date, '-') > 0 THEN try_cast(trim(split_part(date, '-', 2)) AS SMALLINT) END AS "Month",
       count(*) AS "numberOfFlights"
FROM bookings GROUP BY 1 ORDER BY 1 NULLS FIRST
