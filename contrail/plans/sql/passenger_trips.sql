WITH l AS (
  SELECT "passengerId", "flightId", {'date': "date", 'from': "from", 'to': "to"} AS r FROM (
    SELECT *, row_number() OVER (PARTITION BY "passengerId", "flightId"
                                 ORDER BY "date" NULLS FIRST, "from" NULLS FIRST, "to" NULLS FIRST) AS k
    FROM bookings WHERE "passengerId" IS NOT NULL AND "flightId" IS NOT NULL) WHERE k = 1
), legs AS (
  SELECT "passengerId", "flightId", (CASE WHEN regexp_full_match(r."date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(r."date" AS DATE) END) AS d, r."from" AS "from", r."to" AS "to" FROM l
  WHERE r."from" IS NOT NULL AND r."to" IS NOT NULL AND (CASE WHEN regexp_full_match(r."date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(r."date" AS DATE) END) IS NOT NULL
), s AS (
  SELECT *, CASE WHEN lag("to") OVER w IS NOT NULL AND "from" = lag("to") OVER w AND d - lag(d) OVER w <= 7 THEN 0 ELSE 1 END AS st
  FROM legs WINDOW w AS (PARTITION BY "passengerId" ORDER BY d, "flightId")
), t AS (SELECT *, sum(st) OVER (PARTITION BY "passengerId" ORDER BY d, "flightId" ROWS UNBOUNDED PRECEDING) AS trip FROM s)
SELECT "passengerId", CAST(trip AS INT) AS trip, min(d) AS start_date, max(d) AS end_date, CAST(count(*) AS INT) AS legs,
       arg_min("from", (d, "flightId")) AS origin, arg_max("to", (d, "flightId")) AS destination
FROM t GROUP BY 1, 2
