-- Booking rows per shape of the date text.
WITH c AS (
  SELECT "date",
    CASE WHEN "date" IS NULL THEN 'null'
         WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast("date" AS DATE) IS NOT NULL THEN 'iso'
         WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso_impossible'
         WHEN (CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast("date" AS DATE) END) IS NOT NULL THEN 'unpadded'
         WHEN regexp_full_match("date", '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN 'slash'
         WHEN regexp_full_match("date", '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN 'day_first'
         ELSE 'other' END AS format
  FROM bookings
)
SELECT format, count(*) AS rows, min("date") AS example FROM c GROUP BY 1
