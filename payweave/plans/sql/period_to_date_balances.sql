-- Period-to-date balances per relationship action from Pay Value feeds derived from US classifications:
-- Gross Pay (earnings), Total Deductions (deductions) and Net Pay (earnings less deductions).
WITH r AS (SELECT DISTINCT *, CASE WHEN regexp_full_match(trim(result_value), '-?[0-9]+([.][0-9]+)?') THEN CAST(trim(result_value) AS DECIMAL(38, 6)) END AS v FROM pay_results),
el AS (SELECT DISTINCT element_type_id, classification_name AS c FROM pay_elements WHERE language = 'US'),
feeds AS (
  SELECT 'Gross Pay' AS b, element_type_id, 1 AS sc FROM el WHERE c LIKE '%Earnings'
  UNION SELECT 'Total Deductions', element_type_id, 1 FROM el WHERE c LIKE '%Deductions'
  UNION SELECT 'Net Pay', element_type_id, 1 FROM el WHERE c LIKE '%Earnings'
  UNION SELECT 'Net Pay', element_type_id, -1 FROM el WHERE c LIKE '%Deductions'
), fed AS (
  SELECT r.payroll_relationship_id AS rel, r.time_period_id AS tp, r.action_seq AS seq, f.b, f.sc * r.v AS amt
  FROM r JOIN feeds f ON f.element_type_id = r.element_type_id AND r.input_name = 'Pay Value'
  WHERE r.v IS NOT NULL
), acts AS (
  SELECT DISTINCT payroll_rel_action_id, payroll_relationship_id AS rel, time_period_id AS tp, action_seq AS seq FROM r
)
SELECT acts.payroll_rel_action_id, fed.b AS balance_name, CAST(sum(fed.amt) AS DECIMAL(38, 6)) AS value
FROM acts JOIN fed ON fed.rel = acts.rel AND fed.tp = acts.tp AND fed.seq <= acts.seq
GROUP BY acts.payroll_rel_action_id, fed.b
