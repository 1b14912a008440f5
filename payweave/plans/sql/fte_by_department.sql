-- Headcount and total FTE per department of active primary employees on 2025-03-14, with the US name.
WITH a AS (
  SELECT DISTINCT * FROM assignments
  WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date AND assignment_type = 'E'
    AND primary_flag = 'Y' AND effective_latest_change = 'Y' AND assignment_status_type = 'ACTIVE'
), g AS (
  SELECT organization_id, CAST(count(DISTINCT person_id) AS BIGINT) AS headcount,
         CAST(sum(fte_value) AS DECIMAL(18, 4)) AS total_fte
  FROM a GROUP BY organization_id
)
SELECT g.organization_id, o.name AS department_name, g.headcount, g.total_fte
FROM g LEFT JOIN (SELECT DISTINCT * FROM org_units) o ON o.org_unit_id = g.organization_id
  AND o.unit_kind = 'DEPARTMENT' AND o.language = 'US'
  AND DATE '2025-03-14' BETWEEN o.effective_start_date AND o.effective_end_date
