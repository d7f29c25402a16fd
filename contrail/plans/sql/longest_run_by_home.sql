WITH ev AS (
  SELECT "passengerId", "date", "flightId", seq, 0 AS pos, "from" AS code FROM bookings WHERE "passengerId" IS NOT NULL AND "from" IS NOT NULL
  UNION ALL
  SELECT "passengerId", "date", "flightId", seq, 1, "to" FROM bookings WHERE "passengerId" IS NOT NULL AND "to" IS NOT NULL
), hc AS (SELECT "passengerId", "from" AS h, count(*) AS n FROM bookings
               WHERE "passengerId" IS NOT NULL AND "from" IS NOT NULL GROUP BY 1, 2),
homes AS (SELECT "passengerId", h FROM (SELECT *, row_number() OVER (PARTITION BY "passengerId" ORDER BY n DESC, h) AS k FROM hc) WHERE k = 1), isl AS (
  SELECT ev.*, homes.h AS home,
         count(*) FILTER (WHERE code = homes.h) OVER (PARTITION BY ev."passengerId"
           ORDER BY "date" NULLS FIRST, "flightId" NULLS FIRST, seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM ev JOIN homes ON homes."passengerId" = ev."passengerId"
), per AS (
  SELECT "passengerId", island, count(DISTINCT code) FILTER (WHERE code <> home) AS n FROM isl GROUP BY 1, 2
), runs AS (SELECT "passengerId", CAST(max(n) AS INT) AS "longestRun" FROM per GROUP BY 1)
SELECT runs."passengerId", homes.h AS home, "longestRun" AS longest_run FROM runs JOIN homes USING ("passengerId")
