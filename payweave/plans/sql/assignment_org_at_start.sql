-- Department, position and location names (language US) valid on each assignment version's start date.
WITH a AS (SELECT DISTINCT * FROM assignments),
o AS (SELECT DISTINCT * FROM org_units WHERE language = 'US')
SELECT a.assignment_id, a.effective_start_date, a.effective_sequence,
       d.name AS department_name, p.name AS position_name, l.name AS location_name
FROM a
LEFT JOIN o d ON d.unit_kind = 'DEPARTMENT' AND d.org_unit_id = a.organization_id
  AND a.effective_start_date BETWEEN d.effective_start_date AND d.effective_end_date
LEFT JOIN o p ON p.unit_kind = 'POSITION' AND p.org_unit_id = a.position_id
  AND a.effective_start_date BETWEEN p.effective_start_date AND p.effective_end_date
LEFT JOIN o l ON l.unit_kind = 'LOCATION' AND l.org_unit_id = a.location_id
  AND a.effective_start_date BETWEEN l.effective_start_date AND l.effective_end_date
