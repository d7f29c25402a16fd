-- Cleaned bookings with exact repeats collapsed.
WITH c AS (
  SELECT "passengerId", "flightId",
         upper(regexp_replace("from", '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS "from",
         upper(regexp_replace("to", '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS "to",
         (CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast("date" AS DATE) END) AS flight_date, seq
  FROM bookings WHERE "passengerId" IS NOT NULL AND "flightId" IS NOT NULL
)
SELECT "passengerId", "flightId", "from", "to", flight_date, min(seq) AS seq, CAST(count(*) AS INT) AS copies
FROM c GROUP BY 1, 2, 3, 4, 5
