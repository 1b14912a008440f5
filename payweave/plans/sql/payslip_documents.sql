-- Payslips: one row per person and pay period with completed results; lists in the order of their fields, nulls first.
WITH r AS (
  SELECT DISTINCT *, CASE WHEN regexp_full_match(trim(result_value), '-?[0-9]+([.][0-9]+)?')
                          THEN CAST(trim(result_value) AS DECIMAL(38, 6)) END AS v
  FROM pay_results WHERE action_status = 'C'
), slips AS (
  SELECT person_id, time_period_id, period_end_date, sum(CASE WHEN input_name = 'Net Pay' THEN v END) AS net_pay
  FROM r GROUP BY ALL
), last_action AS (
  SELECT DISTINCT person_id, time_period_id, period_end_date, payroll_rel_action_id FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id, time_period_id, period_end_date
                                 ORDER BY action_seq DESC, payroll_rel_action_id DESC) AS n FROM r) WHERE n = 1
), named AS (
  SELECT r.*, e.element_name, e.classification_name,
         row_number() OVER (PARTITION BY r.run_result_id, r.input_name ORDER BY e.effective_start_date DESC) AS n
  FROM r JOIN pay_elements e ON e.element_type_id = r.element_type_id AND e.language = 'US'
    AND r.process_sub_date BETWEEN e.effective_start_date AND e.effective_end_date
  WHERE r.input_name = 'Pay Value'
), amounts AS (
  SELECT person_id, time_period_id, period_end_date, element_name, classification_name LIKE '%Earnings' AS earned,
         sum(v) AS amount
  FROM named WHERE n = 1 AND (classification_name LIKE '%Earnings' OR classification_name LIKE '%Deductions')
  GROUP BY ALL HAVING sum(v) IS NOT NULL
), lists AS (
  SELECT person_id, time_period_id, period_end_date,
         list(struct_pack(element_name := element_name, amount := CAST(amount AS DECIMAL(38, 6)))
              ORDER BY element_name NULLS FIRST, amount NULLS FIRST) FILTER (earned) AS earnings,
         list(struct_pack(element_name := element_name, amount := CAST(amount AS DECIMAL(38, 6)))
              ORDER BY element_name NULLS FIRST, amount NULLS FIRST) FILTER (NOT earned) AS deductions
  FROM amounts GROUP BY ALL
), held AS (
  SELECT payroll_rel_action_id,
         list(struct_pack(balance_name := balance_name, dimension_name := dimension_name, balance_value := balance_value)
              ORDER BY balance_name NULLS FIRST, dimension_name NULLS FIRST, balance_value NULLS FIRST) AS balances
  FROM balances GROUP BY ALL
), names AS (
  SELECT s.person_id, s.time_period_id, s.period_end_date, p.person_number, p.first_name, p.last_name,
         row_number() OVER (PARTITION BY s.person_id, s.time_period_id, s.period_end_date
                            ORDER BY p.effective_start_date DESC) AS n
  FROM slips s JOIN persons p ON p.person_id = s.person_id AND p.name_type = 'GLOBAL'
    AND s.period_end_date BETWEEN p.effective_start_date AND p.effective_end_date
)
SELECT s.person_id, s.time_period_id, s.period_end_date, n.person_number, n.first_name, n.last_name,
       coalesce(l.earnings, []) AS earnings, coalesce(l.deductions, []) AS deductions,
       CAST(s.net_pay AS DECIMAL(38, 6)) AS net_pay, coalesce(h.balances, []) AS balances
FROM slips s
JOIN last_action a USING (person_id, time_period_id, period_end_date)
LEFT JOIN lists l USING (person_id, time_period_id, period_end_date)
LEFT JOIN held h ON h.payroll_rel_action_id = a.payroll_rel_action_id
LEFT JOIN names n ON n.person_id = s.person_id AND n.time_period_id = s.time_period_id
  AND n.period_end_date = s.period_end_date AND n.n = 1
