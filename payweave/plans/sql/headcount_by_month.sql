-- Active primary employees per month end (Jan 2024 to Dec 2025), employer and department.
WITH months AS (
  SELECT CAST(last_day(m) AS DATE) AS d FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-02', INTERVAL 1 MONTH) t(m)
), a AS (
  SELECT DISTINCT * FROM assignments
  WHERE assignment_type = 'E' AND primary_flag = 'Y' AND effective_latest_change = 'Y'
    AND assignment_status_type = 'ACTIVE'
)
SELECT months.d AS month_end, a.legal_entity_id, a.organization_id, CAST(count(DISTINCT a.person_id) AS BIGINT) AS headcount
FROM months JOIN a ON months.d BETWEEN a.effective_start_date AND a.effective_end_date
GROUP BY ALL
