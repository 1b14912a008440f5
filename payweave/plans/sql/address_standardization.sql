-- Postcodes without spaces in upper case, spaced the GB or IE way, flagged when they differ from the stored one.
WITH a AS (SELECT DISTINCT * FROM addresses WHERE postal_code IS NOT NULL),
c AS (SELECT *, upper(replace(postal_code, ' ', '')) AS pc FROM a),
s AS (
  SELECT address_id, effective_start_date, postal_code,
         CASE WHEN country = 'GB' AND length(pc) BETWEEN 5 AND 7 THEN substr(pc, 1, length(pc) - 3) || ' ' || right(pc, 3)
              WHEN country = 'IE' AND length(pc) = 7 THEN substr(pc, 1, 3) || ' ' || substr(pc, 4)
              ELSE pc END AS postal_code_std
  FROM c
)
SELECT *, postal_code_std <> postal_code AS changed FROM s
