-- Last change of each assignment day, with adjacent days of equal tracked attributes merged into one version.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY assignment_id, effective_start_date ORDER BY effective_sequence DESC) AS rn
    FROM (SELECT DISTINCT * FROM assignments WHERE effective_latest_change = 'Y')
  ) WHERE rn = 1
), f AS (
  SELECT *, CASE WHEN effective_start_date = lag(effective_end_date) OVER w + 1
                  AND organization_id IS NOT DISTINCT FROM lag(organization_id) OVER w
                  AND position_id IS NOT DISTINCT FROM lag(position_id) OVER w
                  AND location_id IS NOT DISTINCT FROM lag(location_id) OVER w
                  AND assignment_status_type IS NOT DISTINCT FROM lag(assignment_status_type) OVER w
                  AND normal_hours IS NOT DISTINCT FROM lag(normal_hours) OVER w
                  AND primary_flag IS NOT DISTINCT FROM lag(primary_flag) OVER w
             THEN 0 ELSE 1 END AS new_run
  FROM d WINDOW w AS (PARTITION BY assignment_id ORDER BY effective_start_date)
), i AS (
  SELECT *, sum(new_run) OVER (PARTITION BY assignment_id ORDER BY effective_start_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM f
)
SELECT assignment_id, min(effective_start_date) AS effective_start_date,
       arg_max(effective_end_date, effective_start_date) AS effective_end_date,
       any_value(organization_id) AS organization_id, any_value(position_id) AS position_id,
       any_value(location_id) AS location_id, any_value(assignment_status_type) AS assignment_status_type,
       any_value(normal_hours) AS normal_hours, any_value(primary_flag) AS primary_flag
FROM i GROUP BY assignment_id, island
