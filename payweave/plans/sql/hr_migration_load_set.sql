-- Entities per HR table with whether they can be loaded: no overlapping versions, and every parent loadable.
WITH p AS (SELECT DISTINCT * FROM persons), sp AS (SELECT DISTINCT * FROM service_periods),
a AS (SELECT DISTINCT * FROM assignments WHERE effective_latest_change = 'Y'),
s AS (SELECT DISTINCT * FROM salaries), ad AS (SELECT DISTINCT * FROM addresses),
em AS (SELECT DISTINCT * FROM emails), ee AS (SELECT DISTINCT * FROM element_entries),
versions AS (
  SELECT 'persons' AS t, person_id AS id, name_type AS k, effective_start_date AS f, effective_end_date AS u,
         md5(CAST(p AS VARCHAR)) AS h FROM p
  UNION ALL SELECT 'assignments', assignment_id, '', effective_start_date, effective_end_date,
                   md5(CAST(a AS VARCHAR)) FROM a
  UNION ALL SELECT 'addresses', address_id, '', effective_start_date, effective_end_date,
                   md5(CAST(ad AS VARCHAR)) FROM ad
  UNION ALL SELECT 'element_entries', element_entry_id, '', effective_start_date, effective_end_date,
                   md5(CAST(ee AS VARCHAR)) FROM ee
), bad AS (
  SELECT DISTINCT x.t, x.id FROM versions x JOIN versions y
    ON x.t = y.t AND x.id = y.id AND x.k IS NOT DISTINCT FROM y.k AND x.h < y.h
   AND greatest(x.f, y.f) <= least(x.u, y.u)
), person_ok AS (SELECT person_id FROM p WHERE person_id NOT IN (SELECT id FROM bad WHERE t = 'persons')),
sp_ok AS (
  SELECT period_of_service_id FROM sp GROUP BY ALL
  HAVING bool_and(coalesce(person_id IN (SELECT person_id FROM person_ok), false))
), a_good AS (
  SELECT assignment_id, bool_and(coalesce(person_id IN (SELECT person_id FROM person_ok), false)
           AND coalesce(period_of_service_id IN (SELECT period_of_service_id FROM sp_ok), false)) AS ok
  FROM a GROUP BY ALL
), a_ok AS (
  SELECT assignment_id FROM a_good WHERE ok AND assignment_id NOT IN (SELECT id FROM bad WHERE t = 'assignments')
), e AS (
  SELECT 'persons' AS t, person_id AS id, true AS ok FROM p
  UNION ALL SELECT 'service_periods', period_of_service_id, person_id IN (SELECT person_id FROM person_ok) FROM sp
  UNION ALL SELECT 'addresses', address_id, person_id IN (SELECT person_id FROM person_ok) FROM ad
  UNION ALL SELECT 'emails', email_address_id, person_id IN (SELECT person_id FROM person_ok) FROM em
  UNION ALL SELECT 'assignments', assignment_id, ok FROM a JOIN a_good USING (assignment_id)
  UNION ALL SELECT 'salaries', salary_id, assignment_id IN (SELECT assignment_id FROM a_ok) FROM s
  UNION ALL SELECT 'element_entries', element_entry_id, assignment_id IN (SELECT assignment_id FROM a_ok) FROM ee
), g AS (SELECT t, id, count(*) AS n, bool_and(coalesce(ok, false)) AS ok FROM e GROUP BY t, id),
r AS (
  SELECT g.*, CASE WHEN bad.id IS NOT NULL THEN 'OVERLAP' WHEN NOT ok THEN 'PARENT' END AS reason
  FROM g LEFT JOIN bad ON bad.t = g.t AND bad.id = g.id
)
SELECT t AS table_name, id AS entity_id, n AS record_count,
       CASE WHEN reason IS NULL THEN 'LOAD' ELSE 'REJECT' END AS status, reason
FROM r
