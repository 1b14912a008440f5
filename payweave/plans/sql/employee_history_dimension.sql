-- Per assignment, the longest runs of days with the same job, person and salary values.
WITH a AS (SELECT DISTINCT * FROM assignments WHERE effective_latest_change = 'Y'),
p AS (SELECT DISTINCT * FROM persons WHERE name_type = 'GLOBAL'),
cuts AS (
  SELECT assignment_id, effective_start_date AS d FROM a
  UNION SELECT assignment_id, effective_end_date + 1 FROM a
  UNION SELECT a.assignment_id, p.effective_start_date FROM a JOIN p USING (person_id)
  UNION SELECT a.assignment_id, p.effective_end_date + 1 FROM a JOIN p USING (person_id)
  UNION SELECT assignment_id, date_from FROM salaries
  UNION SELECT assignment_id, date_to + 1 FROM salaries
), days AS (SELECT assignment_id, d, lead(d) OVER (PARTITION BY assignment_id ORDER BY d) - 1 AS until FROM cuts),
job AS (
  SELECT days.d, days.until, a.* FROM days JOIN a ON a.assignment_id = days.assignment_id
   AND days.d BETWEEN a.effective_start_date AND a.effective_end_date
  QUALIFY row_number() OVER (PARTITION BY a.assignment_id, days.d
                             ORDER BY a.effective_start_date DESC, a.effective_sequence DESC) = 1
), full_rows AS (
  SELECT job.assignment_id, job.d, job.until,
         {'person_id': job.person_id, 'last_name': p.last_name, 'system_person_type': p.system_person_type,
          'assignment_type': job.assignment_type, 'assignment_status_type': job.assignment_status_type,
          'organization_id': job.organization_id, 'position_id': job.position_id, 'location_id': job.location_id,
          'legal_entity_id': job.legal_entity_id, 'manager_assignment_id': job.manager_assignment_id,
          'normal_hours': job.normal_hours, 'fte_value': job.fte_value, 'salary_amount': s.salary_amount,
          'currency_code': s.currency_code} AS v
  FROM job
  LEFT JOIN p ON p.person_id = job.person_id AND job.d BETWEEN p.effective_start_date AND p.effective_end_date
  LEFT JOIN salaries s ON s.assignment_id = job.assignment_id AND job.d BETWEEN s.date_from AND s.date_to
  QUALIFY row_number() OVER (PARTITION BY job.assignment_id, job.d
                             ORDER BY p.effective_start_date DESC NULLS LAST, s.date_from DESC NULLS LAST,
                                      s.salary_id DESC NULLS LAST) = 1
), steps AS (
  SELECT *, CASE WHEN lag(until) OVER w + 1 = d AND lag(v) OVER w IS NOT DISTINCT FROM v THEN 0 ELSE 1 END AS fresh
  FROM full_rows WINDOW w AS (PARTITION BY assignment_id ORDER BY d)
), runs AS (SELECT *, sum(fresh) OVER (PARTITION BY assignment_id ORDER BY d) AS run FROM steps)
SELECT assignment_id, valid_from, valid_to, unnest(v)
FROM (SELECT assignment_id, min(d) AS valid_from, max(until) AS valid_to, any_value(v) AS v
      FROM runs GROUP BY assignment_id, run)
