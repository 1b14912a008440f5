-- Distinct active primary assignments on 2025-03-14 naming each manager assignment.
SELECT manager_assignment_id, CAST(count(DISTINCT assignment_id) AS BIGINT) AS direct_reports
FROM assignments
WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date AND primary_flag = 'Y'
  AND effective_latest_change = 'Y' AND assignment_status_type = 'ACTIVE' AND manager_assignment_id IS NOT NULL
GROUP BY manager_assignment_id
