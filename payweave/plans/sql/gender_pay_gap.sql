-- Mean and median hourly pay gap (men against women) per employer on 2025-03-14.
WITH a AS (
  SELECT DISTINCT person_id, assignment_id, legal_entity_id, normal_hours FROM assignments
  WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date AND assignment_type = 'E'
    AND primary_flag = 'Y' AND effective_latest_change = 'Y' AND assignment_status_type = 'ACTIVE'
    AND normal_hours > 0
), s AS (
  SELECT DISTINCT * FROM salaries WHERE DATE '2025-03-14' BETWEEN date_from AND date_to AND salary_amount IS NOT NULL
), p AS (
  SELECT DISTINCT * FROM persons
  WHERE name_type = 'GLOBAL' AND DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date
    AND sex IN ('M', 'F')
), e AS (
  SELECT a.legal_entity_id, p.sex, CAST(s.salary_amount AS DOUBLE) / (CAST(a.normal_hours AS DOUBLE) * 52) AS h
  FROM a JOIN s ON s.person_id = a.person_id JOIN p ON p.person_id = a.person_id
), g AS (
  SELECT legal_entity_id, count(*) FILTER (WHERE sex = 'M') AS n_male, count(*) FILTER (WHERE sex = 'F') AS n_female,
         avg(h) FILTER (WHERE sex = 'M') AS mm, avg(h) FILTER (WHERE sex = 'F') AS mf,
         median(h) FILTER (WHERE sex = 'M') AS dm, median(h) FILTER (WHERE sex = 'F') AS df
  FROM e GROUP BY legal_entity_id
)
SELECT legal_entity_id, CAST(n_male AS BIGINT) AS n_male, CAST(n_female AS BIGINT) AS n_female,
       CASE WHEN n_male > 0 AND n_female > 0 THEN (mm - mf) / mm * 100 END AS mean_gap_pct,
       CASE WHEN n_male > 0 AND n_female > 0 THEN (dm - df) / dm * 100 END AS median_gap_pct
FROM g
