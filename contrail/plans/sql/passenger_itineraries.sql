-- Departure codes per passenger in file order, first occurrences and legs.
WITH r AS (SELECT "passengerId", "from", seq FROM bookings WHERE "passengerId" IS NOT NULL AND "from" IS NOT NULL),
f AS (SELECT "passengerId", "from", min(seq) AS s FROM r GROUP BY 1, 2)
SELECT o."passengerId", o.origins, f2.first_seen, CAST(len(o.origins) AS INT) AS legs
FROM (SELECT "passengerId", list("from" ORDER BY seq) AS origins FROM r GROUP BY 1) o
JOIN (SELECT "passengerId", list("from" ORDER BY s) AS first_seen FROM f GROUP BY 1) f2 USING ("passengerId")
