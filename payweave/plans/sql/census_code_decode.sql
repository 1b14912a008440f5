-- Meanings of the sex and country codes in use (enabled, language US); an ambiguous code raises.
WITH codes AS (
  SELECT DISTINCT 'sex' AS code_type, sex AS code, 'PER_SEX_CODES' AS lt FROM persons WHERE sex IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'country', country, 'COUNTRY_NAMES' FROM addresses WHERE country IS NOT NULL
), lk AS (
  SELECT lookup_type, lookup_code, count(*) AS n, min(meaning) AS m
  FROM (SELECT DISTINCT * FROM lookups)
  WHERE enabled_flag = 'Y' AND language = 'US'
  GROUP BY lookup_type, lookup_code
)
SELECT code_type, code, CASE WHEN n > 1 THEN error('ambiguous code ' || code) ELSE m END AS meaning
FROM codes LEFT JOIN lk ON lk.lookup_type = codes.lt AND lk.lookup_code = codes.code
