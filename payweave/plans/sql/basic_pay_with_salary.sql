-- Basic salary results with the salary in force at their period's end: the latest-starting one, then the highest id.
WITH r AS (
  SELECT DISTINCT * FROM pay_results
  WHERE action_status = 'C' AND period_category = 'E' AND input_name = 'Pay Value' AND element_type_id IN (
    SELECT element_type_id FROM pay_elements WHERE language = 'US' AND element_name = 'Basic Salary')
), p AS (
  SELECT DISTINCT r.run_result_id, r.person_id, a.assignment_id, r.period_end_date,
         CASE WHEN regexp_full_match(trim(result_value), '-?[0-9]+([.][0-9]+)?')
              THEN CAST(trim(result_value) AS DECIMAL(38, 6)) END AS paid
  FROM r JOIN assignments a ON a.payroll_relationship_id = r.payroll_relationship_id
    AND a.primary_flag = 'Y' AND a.effective_latest_change = 'Y'
    AND r.process_sub_date BETWEEN a.effective_start_date AND a.effective_end_date
    AND (r.assignment_id = a.assignment_id OR r.assignment_id IS NULL)
), s AS (
  SELECT e.period_end_date, s.assignment_id, s.salary_amount, s.currency_code
  FROM salaries s JOIN (SELECT DISTINCT period_end_date FROM p) e ON e.period_end_date BETWEEN s.date_from AND s.date_to
  QUALIFY row_number() OVER (PARTITION BY e.period_end_date, s.assignment_id ORDER BY s.date_from DESC, s.salary_id DESC) = 1
)
SELECT p.*, s.salary_amount, s.currency_code,
       CAST((CAST(salary_amount * 100 AS HUGEINT) + 6) // 12 / 100 AS DECIMAL(18, 2)) AS monthly_salary
FROM p LEFT JOIN s ON s.assignment_id = p.assignment_id AND s.period_end_date = p.period_end_date
