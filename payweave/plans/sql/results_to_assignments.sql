-- Each distinct result with the primary assignment rows of its relationship valid on its submission date;
-- a null assignment id matches every such row.
WITH r AS (SELECT DISTINCT * FROM pay_results),
a AS (SELECT DISTINCT * FROM assignments WHERE primary_flag = 'Y' AND effective_latest_change = 'Y')
SELECT r.run_result_id, r.input_name, a.assignment_id, a.effective_start_date, a.effective_sequence,
       r.assignment_id IS NULL AS by_wildcard
FROM r JOIN a ON a.payroll_relationship_id = r.payroll_relationship_id
  AND r.process_sub_date BETWEEN a.effective_start_date AND a.effective_end_date
  AND (r.assignment_id = a.assignment_id OR r.assignment_id IS NULL)
