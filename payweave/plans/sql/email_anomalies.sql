-- Current primary people without a W1 address or with several, and W1 addresses held by different people.
WITH pop AS (
  SELECT DISTINCT person_id FROM assignments
  WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date
    AND primary_flag = 'Y' AND effective_latest_change = 'Y'
), w AS (
  SELECT DISTINCT person_id, lower(trim(email_address)) AS addr FROM emails
  WHERE email_type = 'W1' AND email_address IS NOT NULL
)
SELECT person_id, 'NO_WORK_EMAIL' AS issue, CAST(NULL AS VARCHAR) AS detail FROM pop
WHERE person_id NOT IN (SELECT person_id FROM w)
UNION ALL
SELECT person_id, 'SEVERAL_WORK_EMAILS', NULL FROM w WHERE person_id IN (SELECT person_id FROM pop)
GROUP BY person_id HAVING count(*) >= 2
UNION ALL
SELECT person_id, 'SHARED_ADDRESS', addr FROM w
WHERE addr IN (SELECT addr FROM w GROUP BY addr HAVING count(DISTINCT person_id) > 1)
