-- Completed Pay Value totals per month of period start, payroll and element.
WITH r AS (SELECT DISTINCT *, CASE WHEN regexp_full_match(trim(result_value), '-?[0-9]+([.][0-9]+)?') THEN CAST(trim(result_value) AS DECIMAL(38, 6)) END AS v FROM pay_results WHERE input_name = 'Pay Value' AND action_status = 'C')
SELECT CAST(date_trunc('month', period_start_date) AS DATE) AS month, payroll_id, element_type_id,
       CAST(count(*) AS BIGINT) AS result_rows, CAST(count(DISTINCT person_id) AS BIGINT) AS persons,
       CAST(sum(v) AS DECIMAL(38, 2)) AS total
FROM r GROUP BY ALL
