-- Each action paired with the person's primary latest-change assignment versions covering the period's first or last day.
WITH act AS (SELECT DISTINCT payroll_rel_action_id, person_id, period_start_date, period_end_date FROM pay_results),
a AS (SELECT DISTINCT * FROM assignments WHERE effective_latest_change = 'Y' AND primary_flag = 'Y'),
j AS (
  SELECT act.payroll_rel_action_id, a.assignment_id, a.effective_start_date, a.effective_sequence,
         act.period_start_date BETWEEN a.effective_start_date AND a.effective_end_date AS covers_start,
         act.period_end_date BETWEEN a.effective_start_date AND a.effective_end_date AS covers_end
  FROM act JOIN a ON a.person_id = act.person_id
)
SELECT * FROM j WHERE covers_start OR covers_end
