-- Monthly totals over the whole span with the change against the previous month.
WITH m AS (
  SELECT date_trunc('month', d) AS m, count(*) AS n
  FROM (SELECT (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(date AS DATE) END) AS d FROM bookings) WHERE d IS NOT NULL GROUP BY 1
), cal AS (
  SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM m
), full_ AS (
  SELECT CAST(cal.m AS DATE) AS m, coalesce(n, 0) AS bookings FROM cal LEFT JOIN m ON CAST(cal.m AS DATE) = CAST(m.m AS DATE)
)
SELECT CAST(year(m) AS INT) AS year, CAST(month(m) AS INT) AS month, CAST(bookings AS BIGINT) AS bookings,
       lag(bookings) OVER (ORDER BY m) AS previous,
       CASE WHEN lag(bookings) OVER (ORDER BY m) <> 0
            THEN 100.0 * (bookings - lag(bookings) OVER (ORDER BY m)) / lag(bookings) OVER (ORDER BY m) END AS change_pct
FROM full_
