-- Completed Pay Value results whose resolved assignment's service period ended before the pay period started.
WITH r AS (SELECT DISTINCT *, CASE WHEN regexp_full_match(trim(result_value), '-?[0-9]+([.][0-9]+)?')
                                   THEN CAST(trim(result_value) AS DECIMAL(38, 6)) END AS v
           FROM pay_results WHERE input_name = 'Pay Value' AND action_status = 'C'),
a AS (SELECT DISTINCT * FROM assignments WHERE primary_flag = 'Y' AND effective_latest_change = 'Y'),
hit AS (
  SELECT DISTINCT r.run_result_id, r.input_name, r.time_period_id, r.element_type_id, r.person_id, r.v
  FROM r JOIN a ON a.payroll_relationship_id = r.payroll_relationship_id
    AND r.process_sub_date BETWEEN a.effective_start_date AND a.effective_end_date
    AND (r.assignment_id = a.assignment_id OR r.assignment_id IS NULL)
  JOIN (SELECT DISTINCT * FROM service_periods) sp ON sp.period_of_service_id = a.period_of_service_id
  WHERE sp.actual_termination_date < r.period_start_date
)
SELECT time_period_id, element_type_id, CAST(count(*) AS BIGINT) AS result_rows,
       CAST(count(DISTINCT person_id) AS BIGINT) AS persons, CAST(sum(v) AS DECIMAL(38, 2)) AS total
FROM hit GROUP BY time_period_id, element_type_id
