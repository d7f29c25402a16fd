-- Departures and arrivals per country code.
WITH c AS (
  SELECT "from" AS country, 1 AS dep, 0 AS arr FROM bookings WHERE "from" IS NOT NULL
  UNION ALL SELECT "to", 0, 1 FROM bookings WHERE "to" IS NOT NULL
)
SELECT country, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals FROM c GROUP BY 1
