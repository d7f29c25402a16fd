-- The 20 readable dates with the most booking rows.
WITH d AS (SELECT (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(date AS DATE) END) AS date FROM bookings), c AS (
  SELECT date, count(*) AS bookings FROM d WHERE date IS NOT NULL GROUP BY 1
)
SELECT date, bookings, CAST(row_number() OVER (ORDER BY bookings DESC, date) AS INT) AS rank
FROM c ORDER BY bookings DESC, date LIMIT 20
