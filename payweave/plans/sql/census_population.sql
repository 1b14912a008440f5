-- Census population on 2025-03-14 for the two listed employers, with optional e-mail, salary and address ids.
WITH p AS (
  SELECT DISTINCT * FROM persons
  WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date
    AND name_type = 'GLOBAL' AND system_person_type IN ('EMP', 'EX_EMP')
), emp AS (
  SELECT DISTINCT org_unit_id FROM org_units
  WHERE unit_kind = 'EMPLOYER' AND language = 'US'
    AND DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date
    AND name IN ('Halvercombe Systems Ltd', 'Halvercombe Systems Ireland Ltd')
), a AS (
  SELECT DISTINCT * FROM assignments
  WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date
    AND assignment_type = 'E' AND primary_assignment_flag = 'Y' AND effective_latest_change = 'Y'
    AND fte_value IS NOT NULL AND legal_entity_id IN (SELECT org_unit_id FROM emp)
), core AS (
  SELECT p.person_id, a.assignment_id, sp.period_of_service_id, a.assignment_status_type AS st,
         sp.actual_termination_date AS term
  FROM p JOIN a ON a.person_id = p.person_id
  LEFT JOIN (SELECT DISTINCT * FROM service_periods) sp
    ON sp.period_of_service_id = a.period_of_service_id AND sp.person_id = p.person_id
), kept AS (
  SELECT * FROM core
  WHERE (st = 'ACTIVE' AND (term IS NULL OR term <= DATE '2025-03-14' + 180))
     OR (st <> 'ACTIVE' AND term BETWEEN DATE '2025-03-14' - 30 AND DATE '2025-03-14' + 180)
)
SELECT k.person_id, k.assignment_id, k.period_of_service_id, e.email_address_id, s.salary_id, ad.address_id
FROM kept k
LEFT JOIN (SELECT DISTINCT * FROM emails WHERE email_type = 'W1') e ON e.person_id = k.person_id
LEFT JOIN (SELECT DISTINCT * FROM salaries WHERE DATE '2025-03-14' BETWEEN date_from AND date_to) s
  ON s.person_id = k.person_id
LEFT JOIN (SELECT DISTINCT * FROM addresses
           WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date) ad
  ON ad.person_id = k.person_id
