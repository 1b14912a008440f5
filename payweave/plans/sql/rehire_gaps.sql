-- Consecutive periods of service per person (by start, then id) with the days between leaving and rejoining.
WITH sp AS (SELECT DISTINCT * FROM service_periods),
n AS (
  SELECT person_id, period_of_service_id, actual_termination_date,
         lead(period_of_service_id) OVER w AS next_period_id, lead(date_start) OVER w AS next_start
  FROM sp WINDOW w AS (PARTITION BY person_id ORDER BY date_start, period_of_service_id)
)
SELECT person_id, period_of_service_id AS previous_period_id, next_period_id,
       actual_termination_date AS previous_termination, next_start,
       CAST(next_start - actual_termination_date AS INTEGER) AS gap_days
FROM n WHERE next_period_id IS NOT NULL
