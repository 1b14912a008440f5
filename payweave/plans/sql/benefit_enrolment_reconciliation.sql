-- Benefit enrolments on 2025-03-31 without a March 2025 Pay Value charge, and charges without an enrolment.
WITH be AS (SELECT DISTINCT element_type_id FROM pay_elements WHERE len(object_groups) > 0),
en AS (
  SELECT DISTINCT person_id, element_type_id FROM element_entries
  WHERE DATE '2025-03-31' BETWEEN effective_start_date AND effective_end_date
    AND element_type_id IN (SELECT element_type_id FROM be)
), ch AS (
  SELECT DISTINCT person_id, element_type_id FROM pay_results
  WHERE input_name = 'Pay Value' AND period_category = 'E'
    AND process_sub_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
    AND element_type_id IN (SELECT element_type_id FROM be)
)
SELECT person_id, element_type_id, 'ENROLLED_NOT_CHARGED' AS status FROM (SELECT * FROM en EXCEPT SELECT * FROM ch)
UNION ALL
SELECT person_id, element_type_id, 'CHARGED_NOT_ENROLLED' FROM (SELECT * FROM ch EXCEPT SELECT * FROM en)
