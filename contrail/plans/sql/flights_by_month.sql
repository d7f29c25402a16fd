-- Booking rows per month read from characters 6-7 of the date text.
SELECT try_cast(trim(substr(date, 6, 2)) AS SMALLINT) AS "Month", count(*) AS "numberOfFlights"
FROM bookings GROUP BY 1 ORDER BY 1 NULLS FIRST
