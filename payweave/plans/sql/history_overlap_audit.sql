-- Unordered pairs of distinct versions of one entity whose closed validity intervals share days.
WITH v AS (
  SELECT 'persons' AS t, person_id AS id, name_type AS detail, effective_start_date AS s, effective_end_date AS e
  FROM (SELECT DISTINCT * FROM persons)
  UNION ALL
  SELECT 'assignments', assignment_id, NULL, effective_start_date, effective_end_date
  FROM (SELECT DISTINCT * FROM assignments) WHERE effective_latest_change = 'Y'
  UNION ALL
  SELECT 'salaries', person_id, NULL, date_from, date_to FROM (SELECT DISTINCT * FROM salaries)
  UNION ALL
  SELECT 'addresses', person_id, address_type, effective_start_date, effective_end_date
  FROM (SELECT DISTINCT * FROM addresses)
), n AS (SELECT *, row_number() OVER () AS rid FROM v)
SELECT a.t AS table_name, a.id AS entity_id, a.detail, least(a.s, b.s) AS start_1, greatest(a.s, b.s) AS start_2,
       CAST(least(a.e, b.e) - greatest(a.s, b.s) + 1 AS INTEGER) AS overlap_days
FROM n a JOIN n b ON a.t = b.t AND a.id = b.id AND a.detail IS NOT DISTINCT FROM b.detail AND a.rid < b.rid
  AND a.s <= b.e AND b.s <= a.e
