-- Per completed action: earnings and deductions Pay Values (by US classification suffix) against Net Pay.
WITH r AS (SELECT DISTINCT * FROM pay_results WHERE action_status = 'C'),
cls AS (SELECT element_type_id, max(classification_name) AS c FROM pay_elements WHERE language = 'US'
        GROUP BY element_type_id),
j AS (SELECT r.payroll_rel_action_id, r.input_name, cls.c, CASE WHEN regexp_full_match(trim(result_value), '-?[0-9]+([.][0-9]+)?') THEN CAST(trim(result_value) AS DECIMAL(38, 6)) END AS v
      FROM r LEFT JOIN cls ON cls.element_type_id = r.element_type_id),
g AS (
  SELECT payroll_rel_action_id,
         CAST(coalesce(sum(v) FILTER (WHERE input_name = 'Pay Value' AND c LIKE '%Earnings'), 0) AS DECIMAL(38, 6)) AS gross,
         CAST(coalesce(sum(v) FILTER (WHERE input_name = 'Pay Value' AND c LIKE '%Deductions'), 0) AS DECIMAL(38, 6)) AS deductions,
         CAST(coalesce(sum(v) FILTER (WHERE input_name = 'Net Pay'), 0) AS DECIMAL(38, 6)) AS net_reported
  FROM j GROUP BY payroll_rel_action_id
)
SELECT *, CAST(gross - deductions - net_reported AS DECIMAL(38, 6)) AS difference FROM g
