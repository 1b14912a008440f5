-- Sick and holiday pay and hours per month and department of each assignment a result applies to.
WITH r AS (
  SELECT DISTINCT * FROM pay_results
  WHERE action_status = 'C' AND period_category = 'E' AND input_name IN ('Pay Value', 'Hours')
    AND regexp_full_match(trim(result_value), '-?[0-9]+([.][0-9]+)?')
), a AS (SELECT DISTINCT * FROM assignments WHERE primary_flag = 'Y' AND effective_latest_change = 'Y'),
el AS (
  SELECT DISTINCT element_type_id, element_name FROM pay_elements
  WHERE language = 'US' AND element_name IN ('Statutory Sick Pay', 'Holiday Pay')
), m AS (
  SELECT r.*, el.element_name, a.organization_id AS org, CAST(trim(r.result_value) AS DECIMAL(38, 6)) AS v
  FROM r JOIN el USING (element_type_id)
  JOIN a ON a.payroll_relationship_id = r.payroll_relationship_id
    AND r.process_sub_date BETWEEN a.effective_start_date AND a.effective_end_date
    AND (r.assignment_id = a.assignment_id OR r.assignment_id IS NULL)
)
SELECT CAST(date_trunc('month', period_start_date) AS DATE) AS month, org AS organization_id, element_name,
       count(DISTINCT person_id) AS persons,
       CAST(sum(v) FILTER (input_name = 'Pay Value') AS DECIMAL(38, 6)) AS total_pay,
       CAST(sum(v) FILTER (input_name = 'Hours') AS DECIMAL(38, 6)) AS total_hours
FROM m GROUP BY ALL
