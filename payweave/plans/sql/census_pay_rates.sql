-- Exact pay rates of primary latest-change assignment rows valid on 2025-03-14, per salary row of the person.
-- Scaled integers: h4, d4 are hours and days times 10^4, h1x hours rounded to one place times 10, s2 salary times
-- 100; floor divisions of non-negative integers give exact half-up rounding and truncation.
WITH a AS (
  SELECT DISTINCT * FROM assignments
  WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date
    AND primary_assignment_flag = 'Y' AND effective_latest_change = 'Y'
), j AS (
  SELECT a.assignment_id, a.effective_start_date, a.effective_sequence, a.full_part_time, a.days_per_week,
         s.salary_id,
         CAST(round(coalesce(a.normal_hours, 0) * 10000) AS HUGEINT) AS h4,
         CAST(round(a.days_per_week * 10000) AS HUGEINT) AS d4,
         CAST(round(round(a.normal_hours, 1) * 10) AS HUGEINT) AS h1x,
         CAST(round(s.salary_amount * 100) AS HUGEINT) AS s2
  FROM a LEFT JOIN (SELECT DISTINCT * FROM salaries WHERE DATE '2025-03-14' BETWEEN date_from AND date_to) s
    ON s.person_id = a.person_id
), r AS (
  SELECT *, CASE WHEN d4 > 0 THEN (100 * h4) // d4 END AS t100,
         CASE WHEN d4 > 0 THEN ((2 * h4 * 10000 + d4) // (2 * d4)) // 100 END AS avg100
  FROM j
)
SELECT assignment_id, effective_start_date, effective_sequence, salary_id,
       CASE WHEN full_part_time = 'PART_TIME' THEN CAST(days_per_week AS DECIMAL(10, 4)) END AS DaysPerWeek,
       CASE WHEN full_part_time = 'PART_TIME' AND d4 > 0 THEN CAST(avg100 AS DECIMAL(20, 0)) / 100 END::DECIMAL(10, 2)
         AS AverageHoursPerDay,
       CASE WHEN full_part_time = 'PART_TIME' AND d4 > 0 AND h1x > 0 AND s2 <> 0
            THEN CAST((2 * s2 * t100 + 52 * h1x * 10) // (2 * 52 * h1x * 10) AS DECIMAL(38, 0)) / 100 END
         ::DECIMAL(18, 2) AS HolidayCostPerDay,
       CASE WHEN h1x > 0 AND s2 IS NOT NULL
            THEN CAST((2 * 375 * s2 + h1x) // (2 * h1x) AS DECIMAL(38, 0)) / 100 END::DECIMAL(18, 2) AS FTESalary
FROM r
