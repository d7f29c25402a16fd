-- Normalised names held by two or more distinct ids.
WITH k AS (
  SELECT DISTINCT
    regexp_replace(trim(regexp_replace(lower(nfc_normalize(coalesce("firstName", ''))), '[ \t\n\r\f\v]+', ' ', 'g')), '^ | $', '', 'g')
    || ' ' ||
    regexp_replace(trim(regexp_replace(lower(nfc_normalize(coalesce("lastName", ''))), '[ \t\n\r\f\v]+', ' ', 'g')), '^ | $', '', 'g')
    AS name_key, "passengerId"
  FROM passengers WHERE "passengerId" IS NOT NULL AND ("firstName" IS NOT NULL OR "lastName" IS NOT NULL)
)
SELECT name_key, list_sort(list("passengerId")) AS ids, CAST(count(*) AS INT) AS passengers
FROM k GROUP BY 1 HAVING count(*) >= 2
