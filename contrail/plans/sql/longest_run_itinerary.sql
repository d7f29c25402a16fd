WITH ev AS (
  SELECT "passengerId", "date", "flightId", seq, 0 AS pos, "from" AS code FROM bookings WHERE "passengerId" IS NOT NULL AND "from" IS NOT NULL
  UNION ALL
  SELECT "passengerId", "date", "flightId", seq, 1, "to" FROM bookings WHERE "passengerId" IS NOT NULL AND "to" IS NOT NULL
), isl AS (
  SELECT ev.*, 'UK' AS home,
         count(*) FILTER (WHERE code = 'UK') OVER (PARTITION BY ev."passengerId"
           ORDER BY "date" NULLS FIRST, "flightId" NULLS FIRST, seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM ev
), per AS (
  SELECT "passengerId", island, count(DISTINCT code) FILTER (WHERE code <> home) AS n FROM isl GROUP BY 1, 2
), runs AS (SELECT "passengerId", CAST(max(n) AS INT) AS "longestRun" FROM per GROUP BY 1)
SELECT "passengerId", "longestRun" FROM runs ORDER BY "longestRun" DESC, "passengerId" LIMIT 100
