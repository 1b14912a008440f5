-- Periods of service starting and ending per calendar month and employer.
WITH sp AS (SELECT DISTINCT * FROM service_periods),
ev AS (
  SELECT CAST(date_trunc('month', date_start) AS DATE) AS month, legal_entity_id, 1 AS j, 0 AS l FROM sp
  UNION ALL
  SELECT CAST(date_trunc('month', actual_termination_date) AS DATE), legal_entity_id, 0, 1 FROM sp
  WHERE actual_termination_date IS NOT NULL
)
SELECT month, legal_entity_id, CAST(sum(j) AS BIGINT) AS joiners, CAST(sum(l) AS BIGINT) AS leavers
FROM ev GROUP BY ALL
