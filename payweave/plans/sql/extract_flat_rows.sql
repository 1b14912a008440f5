-- Flat delivery rows on 2025-03-14: one per person and combination of Asg position, home postcode, W1 e-mail
-- and person type, an empty list giving one null; all 28 fields as text, dates as yyyy-MM-dd.
WITH roots AS (
  SELECT DISTINCT person_id FROM persons
  WHERE person_id IN (SELECT person_id FROM persons WHERE system_person_type IN ('EMP', 'CWK', 'PWK', 'EX_EMP'))
    AND person_id IN (SELECT person_id FROM persons WHERE effective_end_date >= DATE '2025-03-14')
    AND person_id NOT IN (SELECT contact_of_person_id FROM persons WHERE contact_of_person_id IS NOT NULL)
), cand AS (
  SELECT *, CASE WHEN effective_start_date <= DATE '2025-03-14' THEN 0 ELSE 1 END AS pri
  FROM (SELECT DISTINCT * FROM persons)
  WHERE name_type = 'GLOBAL' AND effective_end_date >= DATE '2025-03-14'
), det AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY pri,
             CASE WHEN pri = 0 THEN -epoch(effective_start_date) ELSE epoch(effective_start_date) END) AS rn
    FROM cand) WHERE rn = 1
), a AS (SELECT DISTINCT * FROM assignments WHERE effective_latest_change = 'Y' AND primary_flag = 'Y'),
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
), me AS (SELECT person_id, email_address FROM (SELECT DISTINCT * FROM emails) WHERE email_type = 'W1'),
o AS (SELECT DISTINCT * FROM org_units WHERE language = 'US'),
pos_rows AS (
  SELECT l.person_id, l.business_function, ps.name AS position_name, d.name AS department_name,
         l.organization_id, lo.name AS location_name, l.position_id, l.location_id,
         me.email_address AS mgr_email,
         CASE WHEN mp.first_name IS NULL AND mp.last_name IS NULL THEN NULL
              ELSE concat_ws(' ', trim(mp.first_name), trim(mp.last_name)) END AS mgr_name,
         mp.person_number AS mgr_number, l.assignment_number, sp.contact_after_leaving, l.effective_start_date,
         ma.assignment_number AS mgr_asg_number, sp.date_start, sp.actual_termination_date, sp.last_working_date
  FROM lpa l
  LEFT JOIN ma ON ma.assignment_id = l.manager_assignment_id
  LEFT JOIN mp ON mp.person_id = ma.person_id
  LEFT JOIN me ON me.person_id = ma.person_id
  LEFT JOIN o d ON d.unit_kind = 'DEPARTMENT' AND d.org_unit_id = l.organization_id
    AND greatest(DATE '2025-03-14', l.effective_start_date) BETWEEN d.effective_start_date AND d.effective_end_date
  LEFT JOIN o ps ON ps.unit_kind = 'POSITION' AND ps.org_unit_id = l.position_id
    AND greatest(DATE '2025-03-14', l.effective_start_date) BETWEEN ps.effective_start_date AND ps.effective_end_date
  LEFT JOIN o lo ON lo.unit_kind = 'LOCATION' AND lo.org_unit_id = l.location_id
    AND greatest(DATE '2025-03-14', l.effective_start_date) BETWEEN lo.effective_start_date AND lo.effective_end_date
  LEFT JOIN (SELECT DISTINCT * FROM service_periods) sp ON sp.period_of_service_id = l.period_of_service_id
), home AS (SELECT DISTINCT * FROM addresses WHERE address_type = 'HOME'),
postal AS (
  SELECT person_id, postal_code FROM home h
  WHERE creation_date = (SELECT max(h2.creation_date) FROM home h2 WHERE h2.person_id = h.person_id)
), mail AS (
  SELECT person_id, email_address FROM (SELECT DISTINCT * FROM emails) WHERE email_type = 'W1'
), types AS (
  SELECT DISTINCT person_id, system_person_type FROM persons WHERE effective_end_date >= DATE '2025-03-14'
)
SELECT det.person_number AS Person_Number, det.title AS Title, det.first_name AS First_Name,
       det.last_name AS Last_Name, det.middle_name AS Middle_Name, CAST(r.person_id AS VARCHAR) AS Person_Id,
       det.preferred_first_name AS Preferred_First_Name, det.preferred_surname AS Preferred_Surname,
       p.business_function AS Business_Function, p.position_name AS Position_Name,
       p.department_name AS Department_Name, CAST(p.organization_id AS VARCHAR) AS Department_ID,
       p.location_name AS Location_Name, CAST(p.position_id AS VARCHAR) AS Position_ID,
       CAST(p.location_id AS VARCHAR) AS Location_ID, p.mgr_email AS Manager_Email_Address,
       p.mgr_name AS Manager_Name, p.mgr_number AS Manager_Number, p.assignment_number AS Person_Assignment_Number,
       p.contact_after_leaving AS Contact_Following_End_of_Employment,
       strftime(p.effective_start_date, '%Y-%m-%d') AS Effective_Start_Date,
       p.mgr_asg_number AS Manager_Assignment_Number, strftime(p.date_start, '%Y-%m-%d') AS Hire_Date,
       strftime(p.actual_termination_date, '%Y-%m-%d') AS Termination_Date,
       strftime(p.last_working_date, '%Y-%m-%d') AS Last_day_in_the_office,
       po.postal_code AS Personal_Postal_Code, m.email_address AS Work_Email_Address,
       ty.system_person_type AS Person_Type
FROM roots r
LEFT JOIN det ON det.person_id = r.person_id
LEFT JOIN pos_rows p ON p.person_id = r.person_id
LEFT JOIN postal po ON po.person_id = r.person_id
LEFT JOIN mail m ON m.person_id = r.person_id
LEFT JOIN types ty ON ty.person_id = r.person_id
