-- One row per flight with its most common route and date.
WITH rows AS (
    SELECT passengerId, flightId,
        nullif(upper(regexp_replace("from", '^\s+|\s+$', '', 'g')), '') AS f,
        nullif(upper(regexp_replace("to", '^\s+|\s+$', '', 'g')), '') AS t,
        CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast("date" AS DATE) END AS d
    FROM bookings
    WHERE flightId IS NOT NULL
), f_best AS (
    SELECT flightId, f FROM rows WHERE f IS NOT NULL GROUP BY flightId, f
    QUALIFY row_number() OVER (PARTITION BY flightId ORDER BY count(*) DESC, f) = 1
), t_best AS (
    SELECT flightId, t FROM rows WHERE t IS NOT NULL GROUP BY flightId, t
    QUALIFY row_number() OVER (PARTITION BY flightId ORDER BY count(*) DESC, t) = 1
), d_best AS (
    SELECT flightId, d FROM rows WHERE d IS NOT NULL GROUP BY flightId, d
    QUALIFY row_number() OVER (PARTITION BY flightId ORDER BY count(*) DESC, d) = 1
)
SELECT r.flightId, b1.f AS "from", b2.t AS "to", b3.d AS flight_date,
    count(*) AS bookings, count(DISTINCT passengerId) AS passengers,
    count(*) FILTER (r.f <> b1.f OR r.t <> b2.t OR r.d <> b3.d) AS deviating
FROM rows r
LEFT JOIN f_best b1 USING (flightId) LEFT JOIN t_best b2 USING (flightId) LEFT JOIN d_best b3 USING (flightId)
GROUP BY ALL
