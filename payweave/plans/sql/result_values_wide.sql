-- One row per run result with each input's parsed value in its own column and the reference text.
WITH r AS (SELECT DISTINCT *, CASE WHEN regexp_full_match(trim(result_value), '-?[0-9]+([.][0-9]+)?') THEN CAST(trim(result_value) AS DECIMAL(38, 6)) END AS v FROM pay_results)
SELECT run_result_id, min(element_type_id) AS element_type_id, min(payroll_rel_action_id) AS payroll_rel_action_id,
       min(time_period_id) AS time_period_id,
       max(v) FILTER (WHERE input_name = 'Pay Value') AS pay_value,
       max(v) FILTER (WHERE input_name = 'Amount Deducted') AS amount_deducted,
       max(v) FILTER (WHERE input_name = 'Contribution Amount') AS contribution_amount,
       max(v) FILTER (WHERE input_name = 'Net Pay') AS net_pay,
       max(v) FILTER (WHERE input_name = 'Amount') AS amount,
       max(v) FILTER (WHERE input_name = 'Hours') AS hours,
       max(v) FILTER (WHERE input_name = 'Rate') AS rate,
       max(result_value) FILTER (WHERE input_name = 'Reference') AS reference
FROM r GROUP BY run_result_id
