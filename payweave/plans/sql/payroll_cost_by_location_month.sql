-- Completed monthly Pay Value cost per month and work location of the assignment each result applies to.
WITH r AS (SELECT DISTINCT *, CASE WHEN regexp_full_match(trim(result_value), '-?[0-9]+([.][0-9]+)?')
                                   THEN CAST(trim(result_value) AS DECIMAL(38, 6)) END AS v
           FROM pay_results WHERE input_name = 'Pay Value' AND action_status = 'C' AND period_category = 'E'),
a AS (SELECT DISTINCT * FROM assignments WHERE primary_flag = 'Y' AND effective_latest_change = 'Y')
SELECT CAST(date_trunc('month', r.period_start_date) AS DATE) AS month, a.location_id,
       CAST(count(DISTINCT r.person_id) AS BIGINT) AS persons, CAST(sum(r.v) AS DECIMAL(38, 2)) AS total
FROM r JOIN a ON a.payroll_relationship_id = r.payroll_relationship_id
  AND r.process_sub_date BETWEEN a.effective_start_date AND a.effective_end_date
  AND (r.assignment_id = a.assignment_id OR r.assignment_id IS NULL)
GROUP BY ALL
