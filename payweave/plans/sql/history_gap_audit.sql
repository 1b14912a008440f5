-- Gaps where a salary (per person) or assignment (per id, latest change) history has no version in force.
WITH h AS (
  SELECT 'salaries' AS t, person_id AS id, date_from AS s, date_to AS e FROM (SELECT DISTINCT * FROM salaries)
  UNION ALL
  SELECT 'assignments', assignment_id, effective_start_date, effective_end_date
  FROM (SELECT DISTINCT * FROM assignments) WHERE effective_latest_change = 'Y'
), p AS (
  SELECT DISTINCT h.t, h.id, h.s, (SELECT max(h2.e) FROM h h2 WHERE h2.t = h.t AND h2.id = h.id AND h2.s < h.s) AS pe
  FROM h
)
SELECT t AS table_name, id AS entity_id, pe + 1 AS gap_start, s - 1 AS gap_end, CAST(s - pe - 1 AS INTEGER) AS gap_days
FROM p WHERE pe IS NOT NULL AND s > pe + 1
