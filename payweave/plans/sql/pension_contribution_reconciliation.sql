-- Pension pay against contribution amounts and the balance of the period's last action holding it.
WITH el AS (
  SELECT DISTINCT element_type_id, element_name FROM pay_elements
  WHERE language = 'US' AND element_name IN ('Pension Employee', 'Pension Employer')
), r AS (
  SELECT p.person_id, p.time_period_id, el.element_name, p.input_name,
         CASE WHEN regexp_full_match(trim(p.result_value), '-?[0-9]+([.][0-9]+)?')
              THEN CAST(trim(p.result_value) AS DECIMAL(38, 6)) END AS v
  FROM (SELECT DISTINCT * FROM pay_results WHERE action_status = 'C') p JOIN el USING (element_type_id)
), paid AS (
  SELECT person_id, time_period_id,
         sum(v) FILTER (element_name = 'Pension Employee' AND input_name = 'Pay Value') AS ep,
         sum(v) FILTER (element_name = 'Pension Employee' AND input_name = 'Contribution Amount') AS ec,
         sum(v) FILTER (element_name = 'Pension Employer' AND input_name = 'Pay Value') AS rp,
         sum(v) FILTER (element_name = 'Pension Employer' AND input_name = 'Contribution Amount') AS rc
  FROM r GROUP BY ALL
), b AS (
  SELECT DISTINCT * FROM balances
  WHERE balance_name = 'Pension Contributions' AND dimension_name = '_REL_PTD' AND action_status = 'C'
), ranked AS (
  SELECT b.*, dense_rank() OVER (
           PARTITION BY person_id, time_period_id
           ORDER BY (SELECT max(action_seq) FROM pay_results p WHERE p.payroll_rel_action_id = b.payroll_rel_action_id)
                    DESC NULLS LAST, payroll_rel_action_id DESC) AS k
  FROM b
), bal AS (
  SELECT person_id, time_period_id, sum(balance_value) AS pb FROM ranked WHERE k = 1 GROUP BY ALL
), j AS (
  SELECT *, coalesce(ep, 0) - coalesce(ec, 0) AS ed, coalesce(rp, 0) - coalesce(rc, 0) AS rd,
         coalesce(ep, 0) + coalesce(rp, 0) - coalesce(pb, 0) AS bd
  FROM paid FULL JOIN bal USING (person_id, time_period_id)
)
SELECT person_id, time_period_id, ep AS employee_paid, ec AS employee_contribution, rp AS employer_paid,
       rc AS employer_contribution, pb AS pension_balance, ed AS employee_difference, rd AS employer_difference,
       bd AS balance_difference, ed = 0 AND rd = 0 AND bd = 0 AS reconciled
FROM j
