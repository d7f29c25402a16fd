-- Booking rows per departure country for each of the twelve months.
SELECT "from", count(*) FILTER (WHERE mo = 1) AS m01,
       count(*) FILTER (WHERE mo = 2) AS m02,
       count(*) FILTER (WHERE mo = 3) AS m03,
       count(*) FILTER (WHERE mo = 4) AS m04,
       count(*) FILTER (WHERE mo = 5) AS m05,
       count(*) FILTER (WHERE mo = 6) AS m06,
       count(*) FILTER (WHERE mo = 7) AS m07,
       count(*) FILTER (WHERE mo = 8) AS m08,
       count(*) FILTER (WHERE mo = 9) AS m09,
       count(*) FILTER (WHERE mo = 10) AS m10,
       count(*) FILTER (WHERE mo = 11) AS m11,
       count(*) FILTER (WHERE mo = 12) AS m12
FROM (SELECT "from", try_cast(trim(substr(date, 6, 2)) AS SMALLINT) AS mo FROM bookings WHERE "from" IS NOT NULL) GROUP BY 1
