-- Longest first-seen run of origins either side of 'UK', by the text procedure.
WITH f AS (SELECT "passengerId", "from", min(seq) AS s FROM bookings
           WHERE "passengerId" IS NOT NULL AND "from" IS NOT NULL GROUP BY 1, 2),
j AS (SELECT "passengerId", string_agg("from", ' ' ORDER BY s) AS t FROM f GROUP BY 1),
p AS (SELECT "passengerId", t, regexp_replace(t, '(UK)+$', '') AS stripped FROM j),
pieces AS (SELECT "passengerId",
    CASE WHEN t = '' THEN [''] WHEN stripped = '' THEN []::VARCHAR[] ELSE str_split(stripped, 'UK') END AS ps FROM p)
SELECT "passengerId",
       CAST(coalesce(list_max(list_transform(ps, lambda x: CASE WHEN x = '' THEN 1
                                                        WHEN rtrim(x, ' ') = '' THEN 0
                                                        ELSE len(str_split(rtrim(x, ' '), ' ')) END)), 0) AS INT) AS "longestRun"
FROM pieces ORDER BY "longestRun" DESC, "passengerId" LIMIT 100
