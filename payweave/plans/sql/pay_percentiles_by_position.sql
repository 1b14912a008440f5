-- Nearest-rank 10th, 50th and 90th salary percentiles per position for active primary employees on 2025-03-14.
WITH a AS (
  SELECT DISTINCT * FROM assignments
  WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date AND assignment_type = 'E'
    AND primary_flag = 'Y' AND effective_latest_change = 'Y' AND assignment_status_type = 'ACTIVE'
), s AS (
  SELECT DISTINCT * FROM salaries
  WHERE DATE '2025-03-14' BETWEEN date_from AND date_to AND salary_amount IS NOT NULL
), e AS (SELECT a.position_id, s.salary_amount AS v FROM a JOIN s ON s.person_id = a.person_id),
r AS (SELECT position_id, v, row_number() OVER (PARTITION BY position_id ORDER BY v) AS rn,
             count(*) OVER (PARTITION BY position_id) AS n FROM e)
SELECT position_id, CAST(max(n) AS BIGINT) AS n,
       CAST(min(v) FILTER (WHERE rn = (10 * n + 99) // 100) AS DECIMAL(18, 2)) AS p10,
       CAST(min(v) FILTER (WHERE rn = (50 * n + 99) // 100) AS DECIMAL(18, 2)) AS p50,
       CAST(min(v) FILTER (WHERE rn = (90 * n + 99) // 100) AS DECIMAL(18, 2)) AS p90
FROM r GROUP BY position_id
