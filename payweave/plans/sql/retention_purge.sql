-- Rows of people whose every period of service ended over six years before 14 March 2025.
WITH gone AS (
  SELECT person_id, max(actual_termination_date) AS left_on FROM service_periods GROUP BY person_id
  HAVING count(*) = count(*) FILTER (actual_termination_date < DATE '2019-03-14')
), rows AS (
  SELECT 'persons' AS table_name, person_id FROM persons
  UNION ALL SELECT 'addresses', person_id FROM addresses
  UNION ALL SELECT 'emails', person_id FROM emails
  UNION ALL SELECT 'service_periods', person_id FROM service_periods
  UNION ALL SELECT 'assignments', person_id FROM assignments
  UNION ALL SELECT 'salaries', person_id FROM salaries
  UNION ALL SELECT 'element_entries', person_id FROM element_entries
  UNION ALL SELECT 'pay_results', person_id FROM pay_results
  UNION ALL SELECT 'balances', person_id FROM balances
)
SELECT table_name, person_id, count(*) AS rows_removed, left_on FROM rows JOIN gone USING (person_id) GROUP BY ALL
