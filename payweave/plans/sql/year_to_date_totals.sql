-- Completed Pay Value per person, element and month of period end, with the running calendar-year total.
WITH r AS (SELECT DISTINCT *, CASE WHEN regexp_full_match(trim(result_value), '-?[0-9]+([.][0-9]+)?') THEN CAST(trim(result_value) AS DECIMAL(38, 6)) END AS v FROM pay_results WHERE input_name = 'Pay Value' AND action_status = 'C'),
m AS (SELECT person_id, element_type_id, CAST(date_trunc('month', period_end_date) AS DATE) AS month, sum(v) AS mt
      FROM r GROUP BY ALL)
SELECT person_id, element_type_id, month, CAST(mt AS DECIMAL(38, 2)) AS month_total,
       CAST(sum(mt) OVER (PARTITION BY person_id, element_type_id, year(month) ORDER BY month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS ytd_total
FROM m
