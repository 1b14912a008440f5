-- One document per extracted person on 2025-03-14 (language US): person fields, Asg lists (one position per latest
-- primary assignment row and manager match, with service-period hire data), home postcodes, W1 e-mails, person types.
-- Lists are ordered field by field with nulls first, the order the job's sorted child lists have.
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
), asg AS (
  SELECT person_id, list(business_function ORDER BY business_function NULLS FIRST, position_name NULLS FIRST, department_name NULLS FIRST, organization_id NULLS FIRST, location_name NULLS FIRST, position_id NULLS FIRST, location_id NULLS FIRST, mgr_email NULLS FIRST, mgr_name NULLS FIRST, mgr_number NULLS FIRST, assignment_number NULLS FIRST, effective_start_date NULLS FIRST, mgr_asg_number NULLS FIRST, contact_after_leaving NULLS FIRST, date_start NULLS FIRST, actual_termination_date NULLS FIRST, last_working_date NULLS FIRST) AS Business_Function, list(position_name ORDER BY business_function NULLS FIRST, position_name NULLS FIRST, department_name NULLS FIRST, organization_id NULLS FIRST, location_name NULLS FIRST, position_id NULLS FIRST, location_id NULLS FIRST, mgr_email NULLS FIRST, mgr_name NULLS FIRST, mgr_number NULLS FIRST, assignment_number NULLS FIRST, effective_start_date NULLS FIRST, mgr_asg_number NULLS FIRST, contact_after_leaving NULLS FIRST, date_start NULLS FIRST, actual_termination_date NULLS FIRST, last_working_date NULLS FIRST) AS Position_Name,
         list(department_name ORDER BY business_function NULLS FIRST, position_name NULLS FIRST, department_name NULLS FIRST, organization_id NULLS FIRST, location_name NULLS FIRST, position_id NULLS FIRST, location_id NULLS FIRST, mgr_email NULLS FIRST, mgr_name NULLS FIRST, mgr_number NULLS FIRST, assignment_number NULLS FIRST, effective_start_date NULLS FIRST, mgr_asg_number NULLS FIRST, contact_after_leaving NULLS FIRST, date_start NULLS FIRST, actual_termination_date NULLS FIRST, last_working_date NULLS FIRST) AS Department_Name, list(organization_id ORDER BY business_function NULLS FIRST, position_name NULLS FIRST, department_name NULLS FIRST, organization_id NULLS FIRST, location_name NULLS FIRST, position_id NULLS FIRST, location_id NULLS FIRST, mgr_email NULLS FIRST, mgr_name NULLS FIRST, mgr_number NULLS FIRST, assignment_number NULLS FIRST, effective_start_date NULLS FIRST, mgr_asg_number NULLS FIRST, contact_after_leaving NULLS FIRST, date_start NULLS FIRST, actual_termination_date NULLS FIRST, last_working_date NULLS FIRST) AS Department_ID,
         list(location_name ORDER BY business_function NULLS FIRST, position_name NULLS FIRST, department_name NULLS FIRST, organization_id NULLS FIRST, location_name NULLS FIRST, position_id NULLS FIRST, location_id NULLS FIRST, mgr_email NULLS FIRST, mgr_name NULLS FIRST, mgr_number NULLS FIRST, assignment_number NULLS FIRST, effective_start_date NULLS FIRST, mgr_asg_number NULLS FIRST, contact_after_leaving NULLS FIRST, date_start NULLS FIRST, actual_termination_date NULLS FIRST, last_working_date NULLS FIRST) AS Location_Name, list(position_id ORDER BY business_function NULLS FIRST, position_name NULLS FIRST, department_name NULLS FIRST, organization_id NULLS FIRST, location_name NULLS FIRST, position_id NULLS FIRST, location_id NULLS FIRST, mgr_email NULLS FIRST, mgr_name NULLS FIRST, mgr_number NULLS FIRST, assignment_number NULLS FIRST, effective_start_date NULLS FIRST, mgr_asg_number NULLS FIRST, contact_after_leaving NULLS FIRST, date_start NULLS FIRST, actual_termination_date NULLS FIRST, last_working_date NULLS FIRST) AS Position_ID, list(location_id ORDER BY business_function NULLS FIRST, position_name NULLS FIRST, department_name NULLS FIRST, organization_id NULLS FIRST, location_name NULLS FIRST, position_id NULLS FIRST, location_id NULLS FIRST, mgr_email NULLS FIRST, mgr_name NULLS FIRST, mgr_number NULLS FIRST, assignment_number NULLS FIRST, effective_start_date NULLS FIRST, mgr_asg_number NULLS FIRST, contact_after_leaving NULLS FIRST, date_start NULLS FIRST, actual_termination_date NULLS FIRST, last_working_date NULLS FIRST) AS Location_ID,
         list(mgr_email ORDER BY business_function NULLS FIRST, position_name NULLS FIRST, department_name NULLS FIRST, organization_id NULLS FIRST, location_name NULLS FIRST, position_id NULLS FIRST, location_id NULLS FIRST, mgr_email NULLS FIRST, mgr_name NULLS FIRST, mgr_number NULLS FIRST, assignment_number NULLS FIRST, effective_start_date NULLS FIRST, mgr_asg_number NULLS FIRST, contact_after_leaving NULLS FIRST, date_start NULLS FIRST, actual_termination_date NULLS FIRST, last_working_date NULLS FIRST) AS Manager_Email_Address, list(mgr_name ORDER BY business_function NULLS FIRST, position_name NULLS FIRST, department_name NULLS FIRST, organization_id NULLS FIRST, location_name NULLS FIRST, position_id NULLS FIRST, location_id NULLS FIRST, mgr_email NULLS FIRST, mgr_name NULLS FIRST, mgr_number NULLS FIRST, assignment_number NULLS FIRST, effective_start_date NULLS FIRST, mgr_asg_number NULLS FIRST, contact_after_leaving NULLS FIRST, date_start NULLS FIRST, actual_termination_date NULLS FIRST, last_working_date NULLS FIRST) AS Manager_Name, list(mgr_number ORDER BY business_function NULLS FIRST, position_name NULLS FIRST, department_name NULLS FIRST, organization_id NULLS FIRST, location_name NULLS FIRST, position_id NULLS FIRST, location_id NULLS FIRST, mgr_email NULLS FIRST, mgr_name NULLS FIRST, mgr_number NULLS FIRST, assignment_number NULLS FIRST, effective_start_date NULLS FIRST, mgr_asg_number NULLS FIRST, contact_after_leaving NULLS FIRST, date_start NULLS FIRST, actual_termination_date NULLS FIRST, last_working_date NULLS FIRST) AS Manager_Number,
         list(assignment_number ORDER BY business_function NULLS FIRST, position_name NULLS FIRST, department_name NULLS FIRST, organization_id NULLS FIRST, location_name NULLS FIRST, position_id NULLS FIRST, location_id NULLS FIRST, mgr_email NULLS FIRST, mgr_name NULLS FIRST, mgr_number NULLS FIRST, assignment_number NULLS FIRST, effective_start_date NULLS FIRST, mgr_asg_number NULLS FIRST, contact_after_leaving NULLS FIRST, date_start NULLS FIRST, actual_termination_date NULLS FIRST, last_working_date NULLS FIRST) AS Person_Assignment_Number,
         list(contact_after_leaving ORDER BY business_function NULLS FIRST, position_name NULLS FIRST, department_name NULLS FIRST, organization_id NULLS FIRST, location_name NULLS FIRST, position_id NULLS FIRST, location_id NULLS FIRST, mgr_email NULLS FIRST, mgr_name NULLS FIRST, mgr_number NULLS FIRST, assignment_number NULLS FIRST, effective_start_date NULLS FIRST, mgr_asg_number NULLS FIRST, contact_after_leaving NULLS FIRST, date_start NULLS FIRST, actual_termination_date NULLS FIRST, last_working_date NULLS FIRST) AS Contact_Following_End_of_Employment,
         list(effective_start_date ORDER BY business_function NULLS FIRST, position_name NULLS FIRST, department_name NULLS FIRST, organization_id NULLS FIRST, location_name NULLS FIRST, position_id NULLS FIRST, location_id NULLS FIRST, mgr_email NULLS FIRST, mgr_name NULLS FIRST, mgr_number NULLS FIRST, assignment_number NULLS FIRST, effective_start_date NULLS FIRST, mgr_asg_number NULLS FIRST, contact_after_leaving NULLS FIRST, date_start NULLS FIRST, actual_termination_date NULLS FIRST, last_working_date NULLS FIRST) AS Effective_Start_Date, list(mgr_asg_number ORDER BY business_function NULLS FIRST, position_name NULLS FIRST, department_name NULLS FIRST, organization_id NULLS FIRST, location_name NULLS FIRST, position_id NULLS FIRST, location_id NULLS FIRST, mgr_email NULLS FIRST, mgr_name NULLS FIRST, mgr_number NULLS FIRST, assignment_number NULLS FIRST, effective_start_date NULLS FIRST, mgr_asg_number NULLS FIRST, contact_after_leaving NULLS FIRST, date_start NULLS FIRST, actual_termination_date NULLS FIRST, last_working_date NULLS FIRST) AS Manager_Assignment_Number,
         list(date_start ORDER BY business_function NULLS FIRST, position_name NULLS FIRST, department_name NULLS FIRST, organization_id NULLS FIRST, location_name NULLS FIRST, position_id NULLS FIRST, location_id NULLS FIRST, mgr_email NULLS FIRST, mgr_name NULLS FIRST, mgr_number NULLS FIRST, assignment_number NULLS FIRST, effective_start_date NULLS FIRST, mgr_asg_number NULLS FIRST, contact_after_leaving NULLS FIRST, date_start NULLS FIRST, actual_termination_date NULLS FIRST, last_working_date NULLS FIRST) AS Hire_Date, list(actual_termination_date ORDER BY business_function NULLS FIRST, position_name NULLS FIRST, department_name NULLS FIRST, organization_id NULLS FIRST, location_name NULLS FIRST, position_id NULLS FIRST, location_id NULLS FIRST, mgr_email NULLS FIRST, mgr_name NULLS FIRST, mgr_number NULLS FIRST, assignment_number NULLS FIRST, effective_start_date NULLS FIRST, mgr_asg_number NULLS FIRST, contact_after_leaving NULLS FIRST, date_start NULLS FIRST, actual_termination_date NULLS FIRST, last_working_date NULLS FIRST) AS Termination_Date,
         list(last_working_date ORDER BY business_function NULLS FIRST, position_name NULLS FIRST, department_name NULLS FIRST, organization_id NULLS FIRST, location_name NULLS FIRST, position_id NULLS FIRST, location_id NULLS FIRST, mgr_email NULLS FIRST, mgr_name NULLS FIRST, mgr_number NULLS FIRST, assignment_number NULLS FIRST, effective_start_date NULLS FIRST, mgr_asg_number NULLS FIRST, contact_after_leaving NULLS FIRST, date_start NULLS FIRST, actual_termination_date NULLS FIRST, last_working_date NULLS FIRST) AS Last_day_in_the_office
  FROM pos_rows GROUP BY person_id
), home AS (SELECT DISTINCT * FROM addresses WHERE address_type = 'HOME'),
postal AS (
  SELECT person_id, list(postal_code ORDER BY postal_code NULLS FIRST) AS Personal_Postal_Code FROM home h
  WHERE creation_date = (SELECT max(h2.creation_date) FROM home h2 WHERE h2.person_id = h.person_id)
  GROUP BY person_id
), mail AS (
  SELECT person_id, list(email_address ORDER BY email_address NULLS FIRST) AS Work_Email_Address
  FROM (SELECT DISTINCT * FROM emails)
  WHERE email_type = 'W1' GROUP BY person_id
), types AS (
  SELECT person_id, list(DISTINCT system_person_type ORDER BY system_person_type) AS Person_Type FROM persons
  WHERE effective_end_date >= DATE '2025-03-14' GROUP BY person_id
)
SELECT r.person_id, det.person_number AS Person_Number, det.title AS Title, det.first_name AS First_Name,
       det.last_name AS Last_Name, det.middle_name AS Middle_Name, det.preferred_first_name AS Preferred_First_Name,
       det.preferred_surname AS Preferred_Surname,
       coalesce(asg.Business_Function, []) AS Business_Function, coalesce(asg.Position_Name, []) AS Position_Name,
       coalesce(asg.Department_Name, []) AS Department_Name, coalesce(asg.Department_ID, []) AS Department_ID,
       coalesce(asg.Location_Name, []) AS Location_Name, coalesce(asg.Position_ID, []) AS Position_ID,
       coalesce(asg.Location_ID, []) AS Location_ID, coalesce(asg.Manager_Email_Address, []) AS Manager_Email_Address,
       coalesce(asg.Manager_Name, []) AS Manager_Name, coalesce(asg.Manager_Number, []) AS Manager_Number,
       coalesce(asg.Person_Assignment_Number, []) AS Person_Assignment_Number,
       coalesce(asg.Contact_Following_End_of_Employment, []) AS Contact_Following_End_of_Employment,
       coalesce(asg.Effective_Start_Date, []) AS Effective_Start_Date,
       coalesce(asg.Manager_Assignment_Number, []) AS Manager_Assignment_Number,
       coalesce(asg.Hire_Date, []) AS Hire_Date, coalesce(asg.Termination_Date, []) AS Termination_Date,
       coalesce(asg.Last_day_in_the_office, []) AS Last_day_in_the_office,
       coalesce(postal.Personal_Postal_Code, []) AS Personal_Postal_Code,
       coalesce(mail.Work_Email_Address, []) AS Work_Email_Address, coalesce(types.Person_Type, []) AS Person_Type
FROM roots r
LEFT JOIN det ON det.person_id = r.person_id
LEFT JOIN asg ON asg.person_id = r.person_id
LEFT JOIN postal ON postal.person_id = r.person_id
LEFT JOIN mail ON mail.person_id = r.person_id
LEFT JOIN types ON types.person_id = r.person_id
