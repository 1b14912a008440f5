-- Elements with journal-eligible March 2025 results whose US name no ELEMENT ledger mapping covers.
WITH r AS (
  SELECT DISTINCT * FROM pay_results
  WHERE period_category = 'E' AND period_name IN ('3 2025 GB Monthly', '3 2025 IE Monthly')
    AND retro_component_id IS NULL AND input_name IN ('Pay Value', 'Contribution Amount', 'Amount Deducted', 'Net Pay')
), el AS (
  SELECT DISTINCT element_type_id, effective_start_date, effective_end_date, element_name
  FROM pay_elements WHERE language = 'US'
), n AS (
  SELECT r.element_type_id, el.element_name,
         CASE WHEN regexp_full_match(trim(r.result_value), '-?[0-9]+([.][0-9]+)?')
              THEN CAST(trim(r.result_value) AS DECIMAL(38, 6)) END AS v
  FROM r LEFT JOIN el ON el.element_type_id = r.element_type_id
   AND r.process_sub_date BETWEEN el.effective_start_date AND el.effective_end_date
)
SELECT element_type_id, element_name, CAST(count(*) AS BIGINT) AS result_rows,
       CAST(sum(v) AS DECIMAL(38, 6)) AS total_value
FROM n
WHERE element_name IS NULL OR element_name NOT IN (
  SELECT meaning FROM lookups WHERE lookup_type = 'LEDGER_ACCOUNT_MAP' AND lookup_code NOT LIKE 'BAL_%')
GROUP BY element_type_id, element_name
