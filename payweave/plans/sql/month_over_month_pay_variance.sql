-- Monthly Pay Value totals per person and element changing by more than 20% from the previous month.
WITH r AS (SELECT DISTINCT *, CASE WHEN regexp_full_match(trim(result_value), '-?[0-9]+([.][0-9]+)?') THEN CAST(trim(result_value) AS DECIMAL(38, 6)) END AS v FROM pay_results
           WHERE input_name = 'Pay Value' AND action_status = 'C' AND period_category = 'E'),
t AS (
  SELECT person_id, element_type_id, CAST(date_trunc('month', period_start_date) AS DATE) AS month,
         CAST(sum(v) AS DECIMAL(38, 2)) AS total
  FROM r GROUP BY ALL HAVING sum(v) IS NOT NULL
)
SELECT c.person_id, c.element_type_id, c.month, p.total AS previous_total, c.total AS current_total,
       CASE WHEN p.total <> 0 THEN CAST(c.total - p.total AS DOUBLE) / abs(CAST(p.total AS DOUBLE)) * 100 END AS change_pct
FROM t c JOIN t p ON p.person_id = c.person_id AND p.element_type_id = c.element_type_id
  AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
WHERE abs(c.total - p.total) > 0.2 * abs(p.total) OR (p.total = 0 AND c.total <> 0)
