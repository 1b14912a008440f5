-- Balance lines of completed March 2025 actions with an AMOUNT input: each (action, GB active primary
-- assignment covering the period's first or last day, balance mapping), valued by its non-zero _REL_PTD balance.
WITH rs AS (
  SELECT * FROM pay_results
  WHERE action_status = 'C' AND period_category = 'E' AND period_name IN ('3 2025 GB Monthly', '3 2025 IE Monthly')
), act AS (
  SELECT DISTINCT payroll_rel_action_id, person_id, period_start_date, period_end_date FROM rs
  WHERE payroll_rel_action_id IN (SELECT payroll_rel_action_id FROM rs WHERE upper(input_name) = 'AMOUNT')
    AND person_id IN (SELECT person_id FROM persons
                      WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date)
), a AS (
  SELECT DISTINCT * FROM assignments
  WHERE assignment_type = 'E' AND primary_flag = 'Y' AND effective_latest_change = 'Y'
    AND assignment_status_type = 'ACTIVE' AND legislation_code = 'GB'
), pairs AS (
  SELECT DISTINCT act.payroll_rel_action_id, act.period_end_date, a.assignment_id
  FROM act JOIN a ON a.person_id = act.person_id
   AND (act.period_start_date BETWEEN a.effective_start_date AND a.effective_end_date
        OR act.period_end_date BETWEEN a.effective_start_date AND a.effective_end_date)
), mp AS (
  SELECT meaning, tag,
         CASE WHEN instr(description, '|') > 1 THEN substr(description, 1, instr(description, '|') - 1) END AS Account,
         nullif(CASE WHEN instr(description, '|') = 0 THEN description
                     ELSE substr(description, instr(description, '|') + 1) END, '') AS Account_Internal_ID
  FROM (SELECT DISTINCT * FROM lookups)
  WHERE lookup_type = 'LEDGER_ACCOUNT_MAP' AND lookup_code LIKE 'BAL_%'
), b AS (
  SELECT payroll_rel_action_id, assignment_id, balance_name, sum(balance_value) AS s
  FROM (SELECT DISTINCT * FROM balances)
  WHERE dimension_name = '_REL_PTD' AND legislation_code = 'GB' AND balance_value <> 0
  GROUP BY payroll_rel_action_id, assignment_id, balance_name
), v AS (
  SELECT pairs.period_end_date, mp.*, round(b.s, 2) AS v
  FROM pairs CROSS JOIN mp
  LEFT JOIN b ON b.payroll_rel_action_id = pairs.payroll_rel_action_id AND b.assignment_id = pairs.assignment_id
   AND b.balance_name = mp.meaning
)
SELECT strftime(CAST(period_end_date - INTERVAL 7 MONTH AS DATE), '%m%Y') || '99' AS External_Id,
       '2' AS Subsidiary, strftime(period_end_date, '%d/%m/%Y') AS Date, 'GBP' AS Currency,
       Account, Account_Internal_ID, ' ' AS Sales_Organisation, ' ' AS Item_Class, ' ' AS Item_class_Internal_id,
       ' ' AS Location, ' ' AS Business_Line,
       CAST(CASE WHEN (tag = '+' AND v > 0) OR (tag = '-' AND v < 0) THEN abs(v) END AS DECIMAL(38, 6)) AS Debit,
       CAST(CASE WHEN (tag = '+' AND v < 0) OR (tag = '-' AND v > 0) THEN abs(v) END AS DECIMAL(38, 6)) AS Credit,
       meaning AS Header_Memo, strftime(period_end_date, '%b %y') || ' UK Payroll' AS Line_Memo
FROM v
