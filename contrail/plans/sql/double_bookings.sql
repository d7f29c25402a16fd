-- Passengers with several flights out of one country on one day.
WITH rows AS (
    SELECT passengerId, flightId,
        nullif(upper(regexp_replace("from", '^\s+|\s+$', '', 'g')), '') AS f,
        nullif(upper(regexp_replace("to", '^\s+|\s+$', '', 'g')), '') AS t,
        CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast("date" AS DATE) END AS d
    FROM bookings
)
SELECT passengerId, d AS flight_date, f AS "from",
    count(DISTINCT flightId) AS flights, count(*) AS bookings
FROM rows
WHERE passengerId IS NOT NULL AND flightId IS NOT NULL AND f IS NOT NULL AND d IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT flightId) > 1
