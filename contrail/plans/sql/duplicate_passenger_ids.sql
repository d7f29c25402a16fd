-- Ids registered more than once and whether their names agree.
SELECT "passengerId", CAST(count(*) AS INT) AS rows,
       CAST(count(DISTINCT ("firstName", "lastName")) AS INT) AS name_variants,
       count(DISTINCT ("firstName", "lastName")) = 1 AS exact_repeat
FROM passengers GROUP BY 1 HAVING count(*) >= 2
