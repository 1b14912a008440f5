-- Each salary row with the person's latest earlier-starting row (ties by highest id) and the change in percent.
WITH s AS (SELECT DISTINCT * FROM salaries),
c AS (
  SELECT s.salary_id, s.person_id, s.date_from, s.salary_amount AS new_amount, p.salary_amount AS previous_amount,
         row_number() OVER (PARTITION BY s.salary_id ORDER BY p.date_from DESC, p.salary_id DESC) AS rn
  FROM s JOIN s p ON p.person_id = s.person_id AND p.date_from < s.date_from
)
SELECT salary_id, person_id, date_from, CAST(previous_amount AS DECIMAL(18, 2)) AS previous_amount,
       CAST(new_amount AS DECIMAL(18, 2)) AS new_amount,
       CASE WHEN previous_amount <> 0 AND new_amount IS NOT NULL
            THEN CAST(new_amount - previous_amount AS DOUBLE) / CAST(previous_amount AS DOUBLE) * 100 END AS change_pct
FROM c WHERE rn = 1
