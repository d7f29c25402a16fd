-- Flights whose rows disagree on route or date.
WITH v AS (SELECT "flightId", CAST(count(DISTINCT ("from", "to", "date")) AS INT) AS variants, count(*) AS rows
           FROM bookings WHERE "flightId" IS NOT NULL GROUP BY 1 HAVING count(DISTINCT ("from", "to", "date")) > 1),
d AS (SELECT "flightId", "date", count(*) AS n FROM bookings WHERE "flightId" IS NOT NULL AND "date" IS NOT NULL GROUP BY 1, 2),
m AS (SELECT "flightId", "date" AS majority_date FROM (
        SELECT *, row_number() OVER (PARTITION BY "flightId" ORDER BY n DESC, "date") AS k FROM d) WHERE k = 1)
SELECT v."flightId", variants, rows, majority_date FROM v LEFT JOIN m USING ("flightId")
