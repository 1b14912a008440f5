-- Point-in-time assignment snapshot on 2025-03-14: last change of the day, latest start, highest sequence.
WITH v AS (
  SELECT DISTINCT * FROM assignments
  WHERE effective_start_date <= DATE '2025-03-14' AND effective_end_date >= DATE '2025-03-14'
    AND effective_latest_change = 'Y'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY assignment_id
                               ORDER BY effective_start_date DESC, effective_sequence DESC) AS rn
  FROM v
)
SELECT assignment_id, person_id, effective_start_date, effective_end_date, effective_sequence, assignment_type,
       assignment_status_type, primary_flag, organization_id, position_id, location_id, manager_assignment_id
FROM r WHERE rn = 1
