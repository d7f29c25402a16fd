-- One row per passenger id with its most common names.
WITH r AS (
  SELECT "passengerId",
    nullif(trim(regexp_replace(nfc_normalize("firstName"), '[ \t\n\r\f\v]+', ' ', 'g')), '') AS f,
    nullif(trim(regexp_replace(nfc_normalize("lastName"), '[ \t\n\r\f\v]+', ' ', 'g')), '') AS l
  FROM passengers WHERE "passengerId" IS NOT NULL
), firsts AS (
  SELECT "passengerId", f FROM r WHERE f IS NOT NULL GROUP BY "passengerId", f
  QUALIFY row_number() OVER (PARTITION BY "passengerId" ORDER BY count(*) DESC, f) = 1
), lasts AS (
  SELECT "passengerId", l FROM r WHERE l IS NOT NULL GROUP BY "passengerId", l
  QUALIFY row_number() OVER (PARTITION BY "passengerId" ORDER BY count(*) DESC, l) = 1
), entries AS (
  SELECT "passengerId", count(*) AS entries, count(DISTINCT {'f': f, 'l': l}) AS spellings FROM r GROUP BY 1
), ids AS (
  SELECT "passengerId" FROM r UNION SELECT "passengerId" FROM bookings WHERE "passengerId" IS NOT NULL
)
SELECT "passengerId", f AS "firstName", l AS "lastName", coalesce(entries, 0) AS entries, coalesce(spellings, 0) AS spellings
FROM ids LEFT JOIN firsts USING ("passengerId") LEFT JOIN lasts USING ("passengerId") LEFT JOIN entries USING ("passengerId")
