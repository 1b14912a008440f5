-- Share of active primary employees on 2025-03-14 enrolled in each benefit item (language US).
WITH heads AS (
  SELECT DISTINCT person_id FROM assignments
  WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date
    AND primary_flag = 'Y' AND effective_latest_change = 'Y' AND assignment_status_type = 'ACTIVE'
), hc AS (SELECT count(*) AS n FROM heads),
items AS (SELECT DISTINCT lookup_code FROM lookups WHERE lookup_type = 'BENEFIT_ ITEM_CODES' AND language = 'US'),
ie AS (
  SELECT DISTINCT replace(og.base_name, 'Benefit_', '') AS code, element_type_id
  FROM (SELECT element_type_id, unnest(object_groups) AS og FROM pay_elements)
), enr AS (
  SELECT ie.code, count(DISTINCT e.person_id) AS n
  FROM element_entries e JOIN ie ON ie.element_type_id = e.element_type_id
  WHERE DATE '2025-03-14' BETWEEN e.effective_start_date AND e.effective_end_date
    AND e.person_id IN (SELECT person_id FROM heads)
  GROUP BY ie.code
)
SELECT i.lookup_code AS ItemExternalID, CAST(coalesce(enr.n, 0) AS BIGINT) AS enrolled,
       CAST(hc.n AS BIGINT) AS headcount,
       CAST(CASE WHEN hc.n > 0 THEN coalesce(enr.n, 0) / hc.n END AS DOUBLE) AS takeup_rate
FROM items i CROSS JOIN hc LEFT JOIN enr ON enr.code = i.lookup_code
