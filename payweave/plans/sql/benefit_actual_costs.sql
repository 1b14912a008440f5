-- March 2025 benefit costs per employee and item from Pay Value results, with enrolment and leaver rules.
WITH r AS (
  SELECT DISTINCT * FROM pay_results
  WHERE input_name = 'Pay Value' AND period_category = 'E'
    AND process_sub_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
), a AS (
  SELECT DISTINCT * FROM assignments WHERE primary_flag = 'Y' AND effective_latest_change = 'Y'
), m AS (
  SELECT r.*, a.period_of_service_id AS pos FROM r JOIN a
    ON a.payroll_relationship_id = r.payroll_relationship_id
   AND r.process_sub_date BETWEEN a.effective_start_date AND a.effective_end_date
   AND (r.assignment_id = a.assignment_id OR r.assignment_id IS NULL)
), en AS (
  SELECT m.* FROM m WHERE EXISTS (
    SELECT 1 FROM element_entries e WHERE e.person_id = m.person_id AND e.element_type_id = m.element_type_id
      AND m.process_sub_date BETWEEN e.effective_start_date AND e.effective_end_date)
), lv AS (
  SELECT en.* FROM en JOIN (SELECT DISTINCT * FROM service_periods) sp ON sp.period_of_service_id = en.pos
  WHERE sp.actual_termination_date IS NULL
     OR date_trunc('month', sp.actual_termination_date) = date_trunc('month', en.period_start_date)
), g AS (
  SELECT element_type_id, effective_start_date AS gs, effective_end_date AS ge,
         og.description AS gdesc, replace(og.base_name, 'Benefit_', '') AS code
  FROM (SELECT element_type_id, effective_start_date, effective_end_date, unnest(object_groups) AS og
        FROM (SELECT DISTINCT * FROM pay_elements WHERE language = 'US'))
), items AS (
  SELECT DISTINCT lookup_code, meaning, description FROM lookups
  WHERE lookup_type = 'BENEFIT_ ITEM_CODES' AND language = 'US' AND source_lang = 'US'
), pn AS (SELECT DISTINCT person_id, person_number FROM persons)
SELECT pn.person_number AS EmployeeNumber, i.description AS CategoryKey, i.lookup_code AS ItemExternalID,
       i.meaning AS ItemName, g.gdesc AS Type,
       CAST(round(sum(CASE WHEN regexp_full_match(trim(lv.result_value), '-?[0-9]+([.][0-9]+)?')
                           THEN CAST(trim(lv.result_value) AS DECIMAL(38, 6)) END), 2) AS DECIMAL(18, 2)) AS EmployeeCost
FROM lv
JOIN g ON g.element_type_id = lv.element_type_id AND lv.process_sub_date BETWEEN g.gs AND g.ge
JOIN items i ON i.lookup_code = g.code
JOIN pn ON pn.person_id = lv.person_id
GROUP BY pn.person_number, i.description, i.lookup_code, i.meaning, g.gdesc
