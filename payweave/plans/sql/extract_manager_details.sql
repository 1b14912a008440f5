-- Manager assignment number, person number, name and W1 e-mail for each latest primary assignment row.
WITH a AS (SELECT DISTINCT * FROM assignments WHERE effective_latest_change = 'Y' AND primary_flag = 'Y'),
mx AS (SELECT person_id, max(effective_start_date) AS m FROM a GROUP BY person_id),
lpa AS (
  SELECT a.* FROM a JOIN mx ON mx.person_id = a.person_id AND a.effective_start_date = mx.m
  WHERE a.assignment_type IN ('E', 'C', 'P') AND a.effective_end_date >= DATE '2025-03-14'
), ma AS (
  SELECT assignment_id, assignment_number, person_id FROM (SELECT DISTINCT * FROM assignments)
  WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date AND effective_latest_change = 'Y'
), mp AS (
  SELECT person_id, person_number, first_name, last_name FROM (SELECT DISTINCT * FROM persons)
  WHERE name_type = 'GLOBAL' AND DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date
), me AS (SELECT person_id, email_address FROM (SELECT DISTINCT * FROM emails) WHERE email_type = 'W1')
SELECT l.assignment_id, l.manager_assignment_id, ma.assignment_number AS Manager_Assignment_Number,
       mp.person_number AS Manager_Number,
       CASE WHEN mp.first_name IS NULL AND mp.last_name IS NULL THEN NULL
            ELSE concat_ws(' ', trim(mp.first_name), trim(mp.last_name)) END AS Manager_Name,
       me.email_address AS Manager_Email_Address
FROM lpa l
LEFT JOIN ma ON ma.assignment_id = l.manager_assignment_id
LEFT JOIN mp ON mp.person_id = ma.person_id
LEFT JOIN me ON me.person_id = ma.person_id
