-- Element lines of the bound March 2025 periods: mapped results split into debit and credit by the mapping's sign.
WITH r AS (
  SELECT DISTINCT * FROM pay_results
  WHERE period_category = 'E' AND period_name IN ('3 2025 GB Monthly', '3 2025 IE Monthly')
    AND retro_component_id IS NULL AND input_name IN ('Pay Value', 'Contribution Amount', 'Amount Deducted', 'Net Pay')
), rp AS (
  SELECT * FROM r WHERE EXISTS (
    SELECT 1 FROM persons p WHERE p.person_id = r.person_id
      AND r.process_sub_date BETWEEN p.effective_start_date AND p.effective_end_date)
), a AS (
  SELECT DISTINCT * FROM assignments WHERE primary_flag = 'Y' AND effective_latest_change = 'Y'
), m AS (
  SELECT rp.* FROM rp JOIN a ON a.payroll_relationship_id = rp.payroll_relationship_id
    AND rp.process_sub_date BETWEEN a.effective_start_date AND a.effective_end_date
    AND (rp.assignment_id = a.assignment_id OR rp.assignment_id IS NULL)
), el AS (
  SELECT DISTINCT element_type_id, effective_start_date, effective_end_date, element_name
  FROM pay_elements WHERE language = 'US'
), mp AS (
  SELECT meaning, tag,
         CASE WHEN instr(description, '|') > 1 THEN substr(description, 1, instr(description, '|') - 1) END AS Account,
         nullif(CASE WHEN instr(description, '|') = 0 THEN description
                     ELSE substr(description, instr(description, '|') + 1) END, '') AS Account_Internal_ID
  FROM (SELECT DISTINCT * FROM lookups)
  WHERE lookup_type = 'LEDGER_ACCOUNT_MAP' AND lookup_code NOT LIKE 'BAL_%'
), v AS (
  SELECT m.period_end_date, mp.*,
         CASE WHEN regexp_full_match(trim(m.result_value), '-?[0-9]+([.][0-9]+)?')
              THEN CAST(trim(m.result_value) AS DECIMAL(38, 6)) END AS v
  FROM m JOIN el ON el.element_type_id = m.element_type_id
    AND m.process_sub_date BETWEEN el.effective_start_date AND el.effective_end_date
  JOIN mp ON mp.meaning = el.element_name
)
SELECT strftime(CAST(period_end_date - INTERVAL 7 MONTH AS DATE), '%m%Y') || '99' AS External_Id,
       '2' AS Subsidiary, strftime(period_end_date, '%d/%m/%Y') AS Date, 'GBP' AS Currency,
       Account, Account_Internal_ID, ' ' AS Sales_Organisation, ' ' AS Item_Class, ' ' AS Item_class_Internal_id,
       ' ' AS Location, ' ' AS Business_Line,
       CAST(CASE WHEN (tag = '+' AND v > 0) OR (tag = '-' AND v < 0) THEN abs(v) END AS DECIMAL(38, 6)) AS Debit,
       CAST(CASE WHEN (tag = '+' AND v < 0) OR (tag = '-' AND v > 0) THEN abs(v) END AS DECIMAL(38, 6)) AS Credit,
       meaning AS Header_Memo, strftime(period_end_date, '%b %y') || ' UK Payroll' AS Line_Memo
FROM v
