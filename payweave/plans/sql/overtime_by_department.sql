-- Overtime hours and pay per month and department, and the department's contracted hours at the month's end.
WITH r AS (
  SELECT DISTINCT * FROM pay_results
  WHERE action_status = 'C' AND period_category = 'E' AND input_name IN ('Pay Value', 'Hours')
    AND regexp_full_match(trim(result_value), '-?[0-9]+([.][0-9]+)?')
    AND element_type_id IN (SELECT element_type_id FROM pay_elements WHERE language = 'US' AND element_name = 'Overtime')
), a AS (SELECT DISTINCT * FROM assignments WHERE effective_latest_change = 'Y'),
m AS (
  SELECT CAST(date_trunc('month', r.period_start_date) AS DATE) AS month, a.organization_id AS org, r.person_id,
         r.input_name, CAST(trim(r.result_value) AS DECIMAL(38, 6)) AS v
  FROM r JOIN a ON a.payroll_relationship_id = r.payroll_relationship_id AND a.primary_flag = 'Y'
    AND r.process_sub_date BETWEEN a.effective_start_date AND a.effective_end_date
    AND (r.assignment_id = a.assignment_id OR r.assignment_id IS NULL)
), o AS (
  SELECT month, org, count(DISTINCT person_id) AS persons,
         CAST(sum(v) FILTER (input_name = 'Pay Value') AS DECIMAL(38, 6)) AS pay,
         CAST(sum(v) FILTER (input_name = 'Hours') AS DECIMAL(38, 6)) AS hours
  FROM m GROUP BY ALL
), v AS (
  SELECT month, a.* FROM (SELECT DISTINCT month FROM o) JOIN a
    ON last_day(month) BETWEEN a.effective_start_date AND a.effective_end_date
  QUALIFY row_number() OVER (PARTITION BY month, assignment_id
                             ORDER BY effective_start_date DESC, effective_sequence DESC) = 1
), c AS (
  SELECT month, organization_id AS org, CAST(sum(normal_hours) AS DOUBLE) * 52 / 12 AS contracted
  FROM v WHERE primary_flag = 'Y' AND assignment_status_type = 'ACTIVE' GROUP BY ALL
)
SELECT o.month, o.org AS organization_id, persons, pay AS overtime_pay, hours AS overtime_hours,
       contracted AS contracted_hours, CAST(hours AS DOUBLE) / nullif(contracted, 0) * 100 AS overtime_percent
FROM o LEFT JOIN c ON c.month = o.month AND c.org IS NOT DISTINCT FROM o.org
