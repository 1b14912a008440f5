-- Distinct dangling ids and the rows holding them for each id reference between the tables.
SELECT 'assignments.person_id' AS reference, 'persons.person_id' AS owner,
       CAST(count(DISTINCT x.person_id) AS BIGINT) AS missing_values, CAST(count(x.person_id) AS BIGINT) AS rows_affected
FROM assignments x WHERE x.person_id IS NOT NULL AND x.person_id NOT IN (SELECT person_id FROM persons WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'salaries.person_id' AS reference, 'persons.person_id' AS owner,
       CAST(count(DISTINCT x.person_id) AS BIGINT) AS missing_values, CAST(count(x.person_id) AS BIGINT) AS rows_affected
FROM salaries x WHERE x.person_id IS NOT NULL AND x.person_id NOT IN (SELECT person_id FROM persons WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'addresses.person_id' AS reference, 'persons.person_id' AS owner,
       CAST(count(DISTINCT x.person_id) AS BIGINT) AS missing_values, CAST(count(x.person_id) AS BIGINT) AS rows_affected
FROM addresses x WHERE x.person_id IS NOT NULL AND x.person_id NOT IN (SELECT person_id FROM persons WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'emails.person_id' AS reference, 'persons.person_id' AS owner,
       CAST(count(DISTINCT x.person_id) AS BIGINT) AS missing_values, CAST(count(x.person_id) AS BIGINT) AS rows_affected
FROM emails x WHERE x.person_id IS NOT NULL AND x.person_id NOT IN (SELECT person_id FROM persons WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'service_periods.person_id' AS reference, 'persons.person_id' AS owner,
       CAST(count(DISTINCT x.person_id) AS BIGINT) AS missing_values, CAST(count(x.person_id) AS BIGINT) AS rows_affected
FROM service_periods x WHERE x.person_id IS NOT NULL AND x.person_id NOT IN (SELECT person_id FROM persons WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'pay_results.person_id' AS reference, 'persons.person_id' AS owner,
       CAST(count(DISTINCT x.person_id) AS BIGINT) AS missing_values, CAST(count(x.person_id) AS BIGINT) AS rows_affected
FROM pay_results x WHERE x.person_id IS NOT NULL AND x.person_id NOT IN (SELECT person_id FROM persons WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'assignments.period_of_service_id' AS reference, 'service_periods.period_of_service_id' AS owner,
       CAST(count(DISTINCT x.period_of_service_id) AS BIGINT) AS missing_values, CAST(count(x.period_of_service_id) AS BIGINT) AS rows_affected
FROM assignments x WHERE x.period_of_service_id IS NOT NULL AND x.period_of_service_id NOT IN (SELECT period_of_service_id FROM service_periods WHERE period_of_service_id IS NOT NULL)
UNION ALL
SELECT 'assignments.manager_assignment_id' AS reference, 'assignments.assignment_id' AS owner,
       CAST(count(DISTINCT x.manager_assignment_id) AS BIGINT) AS missing_values, CAST(count(x.manager_assignment_id) AS BIGINT) AS rows_affected
FROM assignments x WHERE x.manager_assignment_id IS NOT NULL AND x.manager_assignment_id NOT IN (SELECT assignment_id FROM assignments WHERE assignment_id IS NOT NULL)
UNION ALL
SELECT 'salaries.assignment_id' AS reference, 'assignments.assignment_id' AS owner,
       CAST(count(DISTINCT x.assignment_id) AS BIGINT) AS missing_values, CAST(count(x.assignment_id) AS BIGINT) AS rows_affected
FROM salaries x WHERE x.assignment_id IS NOT NULL AND x.assignment_id NOT IN (SELECT assignment_id FROM assignments WHERE assignment_id IS NOT NULL)
UNION ALL
SELECT 'element_entries.assignment_id' AS reference, 'assignments.assignment_id' AS owner,
       CAST(count(DISTINCT x.assignment_id) AS BIGINT) AS missing_values, CAST(count(x.assignment_id) AS BIGINT) AS rows_affected
FROM element_entries x WHERE x.assignment_id IS NOT NULL AND x.assignment_id NOT IN (SELECT assignment_id FROM assignments WHERE assignment_id IS NOT NULL)
UNION ALL
SELECT 'pay_results.assignment_id' AS reference, 'assignments.assignment_id' AS owner,
       CAST(count(DISTINCT x.assignment_id) AS BIGINT) AS missing_values, CAST(count(x.assignment_id) AS BIGINT) AS rows_affected
FROM pay_results x WHERE x.assignment_id IS NOT NULL AND x.assignment_id NOT IN (SELECT assignment_id FROM assignments WHERE assignment_id IS NOT NULL)
UNION ALL
SELECT 'balances.assignment_id' AS reference, 'assignments.assignment_id' AS owner,
       CAST(count(DISTINCT x.assignment_id) AS BIGINT) AS missing_values, CAST(count(x.assignment_id) AS BIGINT) AS rows_affected
FROM balances x WHERE x.assignment_id IS NOT NULL AND x.assignment_id NOT IN (SELECT assignment_id FROM assignments WHERE assignment_id IS NOT NULL)
UNION ALL
SELECT 'element_entries.element_type_id' AS reference, 'pay_elements.element_type_id' AS owner,
       CAST(count(DISTINCT x.element_type_id) AS BIGINT) AS missing_values, CAST(count(x.element_type_id) AS BIGINT) AS rows_affected
FROM element_entries x WHERE x.element_type_id IS NOT NULL AND x.element_type_id NOT IN (SELECT element_type_id FROM pay_elements WHERE element_type_id IS NOT NULL)
UNION ALL
SELECT 'pay_results.element_type_id' AS reference, 'pay_elements.element_type_id' AS owner,
       CAST(count(DISTINCT x.element_type_id) AS BIGINT) AS missing_values, CAST(count(x.element_type_id) AS BIGINT) AS rows_affected
FROM pay_results x WHERE x.element_type_id IS NOT NULL AND x.element_type_id NOT IN (SELECT element_type_id FROM pay_elements WHERE element_type_id IS NOT NULL)
UNION ALL
SELECT 'balances.payroll_rel_action_id' AS reference, 'pay_results.payroll_rel_action_id' AS owner,
       CAST(count(DISTINCT x.payroll_rel_action_id) AS BIGINT) AS missing_values, CAST(count(x.payroll_rel_action_id) AS BIGINT) AS rows_affected
FROM balances x WHERE x.payroll_rel_action_id IS NOT NULL AND x.payroll_rel_action_id NOT IN (SELECT payroll_rel_action_id FROM pay_results WHERE payroll_rel_action_id IS NOT NULL)
