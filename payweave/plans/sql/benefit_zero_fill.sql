-- Zero rows for each primary assignment valid on 2025-03-14 and benefit item with no March 2025 result in its group.
WITH cat AS (
  SELECT DISTINCT g.gid, i.description AS CategoryKey, i.lookup_code AS ItemExternalID, i.meaning AS ItemName,
         g.gdesc AS Type
  FROM (SELECT og.object_group_id AS gid, og.description AS gdesc, replace(og.base_name, 'Benefit_', '') AS code
        FROM (SELECT unnest(object_groups) AS og FROM pay_elements)) g
  JOIN (SELECT DISTINCT lookup_code, meaning, description FROM lookups
        WHERE lookup_type = 'BENEFIT_ ITEM_CODES' AND language = 'US' AND source_lang = 'US') i
    ON i.lookup_code = g.code
), pop AS (
  SELECT DISTINCT assignment_id, person_id FROM assignments
  WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date
    AND primary_flag = 'Y' AND effective_latest_change = 'Y'
), r AS (
  SELECT DISTINCT * FROM pay_results
  WHERE period_category = 'E' AND process_sub_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
), a AS (
  SELECT DISTINCT * FROM assignments WHERE primary_flag = 'Y' AND effective_latest_change = 'Y'
), m AS (
  SELECT r.element_type_id, r.process_sub_date, a.assignment_id FROM r JOIN a
    ON a.payroll_relationship_id = r.payroll_relationship_id
   AND r.process_sub_date BETWEEN a.effective_start_date AND a.effective_end_date
   AND (r.assignment_id = a.assignment_id OR r.assignment_id IS NULL)
), charged AS (
  SELECT DISTINCT m.assignment_id, pe.og.object_group_id AS gid
  FROM m JOIN (SELECT element_type_id, effective_start_date AS s, effective_end_date AS e,
                      unnest(object_groups) AS og FROM pay_elements) pe
    ON pe.element_type_id = m.element_type_id AND m.process_sub_date BETWEEN pe.s AND pe.e
)
SELECT DISTINCT pn.person_number AS EmployeeNumber, c.CategoryKey, c.ItemExternalID, c.ItemName, c.Type,
       CAST(0 AS DECIMAL(18, 2)) AS EmployeeCost
FROM pop CROSS JOIN cat c
JOIN (SELECT DISTINCT person_id, person_number FROM persons) pn ON pn.person_id = pop.person_id
WHERE NOT EXISTS (SELECT 1 FROM charged ch WHERE ch.assignment_id = pop.assignment_id AND ch.gid = c.gid)
