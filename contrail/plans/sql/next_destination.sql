WITH l AS (
  SELECT "passengerId", "flightId", {'date': "date", 'from': "from", 'to': "to"} AS r FROM (
    SELECT *, row_number() OVER (PARTITION BY "passengerId", "flightId"
                                 ORDER BY "date" NULLS FIRST, "from" NULLS FIRST, "to" NULLS FIRST) AS k
    FROM bookings WHERE "passengerId" IS NOT NULL AND "flightId" IS NOT NULL) WHERE k = 1
), legs AS (
  SELECT "passengerId", "flightId", (CASE WHEN regexp_full_match(r."date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(r."date" AS DATE) END) AS d, r."from" AS "from", r."to" AS "to" FROM l
  WHERE r."from" IS NOT NULL AND r."to" IS NOT NULL AND (CASE WHEN regexp_full_match(r."date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(r."date" AS DATE) END) IS NOT NULL
), tr AS (
  SELECT lag("to") OVER (PARTITION BY "passengerId" ORDER BY d, "flightId") AS cur, "to" AS nxt FROM legs
), m AS (SELECT cur, nxt, count(*) AS n FROM tr WHERE cur IS NOT NULL GROUP BY 1, 2),
best AS (SELECT cur, nxt, n FROM (SELECT *, row_number() OVER (PARTITION BY cur ORDER BY n DESC, nxt) AS k FROM m) WHERE k = 1),
last AS (SELECT "passengerId", arg_max("to", (d, "flightId")) AS current FROM legs GROUP BY 1)
SELECT "passengerId", current, best.nxt AS predicted, best.n AS support FROM last LEFT JOIN best ON best.cur = last.current
