-- Active primary employees on 2025-03-14 by completed years of service.
WITH pop AS (
  SELECT DISTINCT person_id, period_of_service_id FROM assignments
  WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date AND assignment_type = 'E'
    AND primary_flag = 'Y' AND effective_latest_change = 'Y' AND assignment_status_type = 'ACTIVE'
), y AS (
  SELECT date_part('year', age(DATE '2025-03-14', sp.date_start)) AS years
  FROM pop JOIN (SELECT DISTINCT * FROM service_periods) sp ON sp.period_of_service_id = pop.period_of_service_id
)
SELECT CASE WHEN years < 1 THEN '<1' WHEN years <= 2 THEN '1-2' WHEN years <= 5 THEN '3-5'
            WHEN years <= 10 THEN '6-10' ELSE '>10' END AS band,
       CAST(count(*) AS BIGINT) AS headcount
FROM y GROUP BY 1
