-- Employees whose census rows were added, removed or changed between 2024-09-30 and 2025-03-14.
WITH o AS (SELECT EmployeeNumber, list_sort(list(CAST(c AS VARCHAR))) AS r FROM (
WITH p AS (
  SELECT DISTINCT * FROM persons
  WHERE DATE '2024-09-30' BETWEEN effective_start_date AND effective_end_date
    AND name_type = 'GLOBAL' AND system_person_type IN ('EMP', 'EX_EMP')
), emp AS (
  SELECT DISTINCT org_unit_id FROM org_units
  WHERE unit_kind = 'EMPLOYER' AND language = 'US'
    AND DATE '2024-09-30' BETWEEN effective_start_date AND effective_end_date
    AND name IN ('Halvercombe Systems Ltd', 'Halvercombe Systems Ireland Ltd')
), a AS (
  SELECT DISTINCT * FROM assignments
  WHERE DATE '2024-09-30' BETWEEN effective_start_date AND effective_end_date
    AND assignment_type = 'E' AND primary_assignment_flag = 'Y' AND effective_latest_change = 'Y'
    AND fte_value IS NOT NULL AND legal_entity_id IN (SELECT org_unit_id FROM emp)
), core AS (
  SELECT p.person_number, p.title, p.first_name, p.last_name, p.preferred_first_name, p.sex, p.date_of_birth,
         p.person_id, a.assignment_id, a.effective_start_date AS a_start, a.organization_id, a.position_id,
         a.location_id, a.business_function, a.full_part_time, a.assignment_status_type AS st, a.normal_hours,
         a.days_per_week, a.medical_day1, a.dental_day1, a.fte_value, sp.date_start,
         sp.period_of_service_id, sp.actual_termination_date AS term
  FROM p JOIN a ON a.person_id = p.person_id
  LEFT JOIN (SELECT DISTINCT * FROM service_periods) sp
    ON sp.period_of_service_id = a.period_of_service_id AND sp.person_id = p.person_id
), kept AS (
  SELECT * FROM core
  WHERE (st = 'ACTIVE' AND (term IS NULL OR term <= DATE '2024-09-30' + 180))
     OR (st <> 'ACTIVE' AND term BETWEEN DATE '2024-09-30' - 30 AND DATE '2024-09-30' + 180)
),
wide AS (
  SELECT k.*, e.email_address, s.salary_amount, ad.address_line_1, ad.address_line_2, ad.town_or_city, ad.region_2,
         ad.country, ad.postal_code
  FROM kept k
  LEFT JOIN (SELECT DISTINCT * FROM emails WHERE email_type = 'W1') e ON e.person_id = k.person_id
  LEFT JOIN (SELECT DISTINCT * FROM salaries WHERE DATE '2024-09-30' BETWEEN date_from AND date_to) s
    ON s.person_id = k.person_id
  LEFT JOIN (SELECT DISTINCT * FROM addresses
             WHERE DATE '2024-09-30' BETWEEN effective_start_date AND effective_end_date) ad
    ON ad.person_id = k.person_id
), o AS (SELECT DISTINCT * FROM org_units WHERE language = 'US'),
named AS (
  SELECT r.*, d.name AS dept, ps.name AS pos, l.name AS loc
  FROM wide r
  LEFT JOIN o d ON d.unit_kind = 'DEPARTMENT' AND d.org_unit_id = r.organization_id
    AND r.a_start BETWEEN d.effective_start_date AND d.effective_end_date
  LEFT JOIN o ps ON ps.unit_kind = 'POSITION' AND ps.org_unit_id = r.position_id
    AND r.a_start BETWEEN ps.effective_start_date AND ps.effective_end_date
  LEFT JOIN o l ON l.unit_kind = 'LOCATION' AND l.org_unit_id = r.location_id
    AND r.a_start BETWEEN l.effective_start_date AND l.effective_end_date
), lk AS (
  SELECT lookup_type, lookup_code, CASE WHEN count(*) > 1 THEN error('ambiguous code ' || lookup_code)
                                        ELSE min(meaning) END AS m
  FROM (SELECT DISTINCT * FROM lookups) WHERE enabled_flag = 'Y' AND language = 'US'
  GROUP BY lookup_type, lookup_code
), ints AS (
  SELECT n.*, gs.m AS gender, gc.m AS country_name,
         CAST(round(coalesce(n.normal_hours, 0) * 10000) AS HUGEINT) AS h4,
         CAST(round(n.days_per_week * 10000) AS HUGEINT) AS d4,
         CAST(round(round(n.normal_hours, 1) * 10) AS HUGEINT) AS h1x,
         CAST(round(n.salary_amount * 100) AS HUGEINT) AS s2
  FROM named n
  LEFT JOIN lk gs ON gs.lookup_type = 'PER_SEX_CODES' AND gs.lookup_code = n.sex
  LEFT JOIN lk gc ON gc.lookup_type = 'COUNTRY_NAMES' AND gc.lookup_code = n.country
), rates AS (
  SELECT i.*,
         -- hours per day truncated to 2 places, straight from h/d: floor(100 h4 / d4)
         CASE WHEN d4 > 0 THEN (100 * h4) // d4 END AS t100,
         -- hours per day rounded to 4 places, then truncated to 2
         CASE WHEN d4 > 0 THEN ((2 * h4 * 10000 + d4) // (2 * d4)) // 100 END AS avg100
  FROM ints i
)
SELECT person_number AS EmployeeNumber, title AS Title, first_name AS FirstName, last_name AS Surname,
       preferred_first_name AS PreferredName, email_address AS Email, gender AS Gender,
       strftime(date_of_birth, '%d/%m/%Y') AS Birthdate, strftime(date_start, '%d/%m/%Y') AS GroupStartDate,
       strftime(a_start, '%d/%m/%Y') AS StartDate, pos AS JobTitle, dept AS Company, loc AS Location,
       business_function AS Department,
       CASE WHEN full_part_time IS NULL THEN NULL
            ELSE list_aggregate(list_transform(string_split(replace(full_part_time, '_', ' '), ' '),
                                               lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' ') END AS EmploymentType,
       CASE WHEN st = 'ACTIVE' THEN 'Active' ELSE 'Inactive' END AS EmployeeStatus,
       CAST(salary_amount AS DECIMAL(18, 2)) AS SalaryAmount,
       CAST(round(normal_hours, 1) AS DECIMAL(10, 1)) AS ContractualHours,
       CASE WHEN full_part_time = 'PART_TIME' THEN CAST(days_per_week AS DECIMAL(10, 4)) END AS DaysPerWeek,
       CASE WHEN full_part_time = 'PART_TIME' AND d4 > 0 THEN CAST(avg100 AS DECIMAL(20, 0)) / 100 END::DECIMAL(10, 2)
         AS AverageHoursPerDay,
       CASE WHEN full_part_time = 'PART_TIME' AND d4 > 0 AND h1x > 0 AND s2 <> 0
            -- s / 52 / h1 * t = (s2 / 100) * (t100 / 100) / (52 * h1x / 10), to cents
            THEN CAST((2 * s2 * t100 * 10 + 52 * h1x * 100) // (2 * 52 * h1x * 100) AS DECIMAL(38, 0)) / 100 END
         ::DECIMAL(18, 2) AS HolidayCostPerDay,
       CASE WHEN h1x > 0 AND s2 IS NOT NULL
            -- 37.5 * s / h1 = 375 * s2 / (100 * h1x), which is 375 * s2 / h1x in cents
            THEN CAST((2 * 375 * s2 + h1x) // (2 * h1x) AS DECIMAL(38, 0)) / 100 END::DECIMAL(18, 2)
         AS FTESalary,
       address_line_1 AS Address1, address_line_2 AS Address2, town_or_city AS City, region_2 AS County,
       country_name AS Country, postal_code AS Postcode,
       CASE WHEN loc IS NULL THEN NULL WHEN loc = 'Dublin' THEN 'IRL' ELSE 'GBR' END AS CountryIdentifier,
       CASE medical_day1 WHEN 'Y' THEN 'TRUE' WHEN 'N' THEN 'FALSE' END AS PMIBenefitsDay1,
       CASE dental_day1 WHEN 'Y' THEN 'TRUE' WHEN 'N' THEN 'FALSE' END AS DentalBenefitsDay1,
       strftime(term, '%d/%m/%Y') AS LeaveDate, CAST(fte_value AS DECIMAL(10, 4)) AS FTE
FROM rates

) c GROUP BY EmployeeNumber),
n AS (SELECT EmployeeNumber, list_sort(list(CAST(c AS VARCHAR))) AS r FROM (
WITH p AS (
  SELECT DISTINCT * FROM persons
  WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date
    AND name_type = 'GLOBAL' AND system_person_type IN ('EMP', 'EX_EMP')
), emp AS (
  SELECT DISTINCT org_unit_id FROM org_units
  WHERE unit_kind = 'EMPLOYER' AND language = 'US'
    AND DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date
    AND name IN ('Halvercombe Systems Ltd', 'Halvercombe Systems Ireland Ltd')
), a AS (
  SELECT DISTINCT * FROM assignments
  WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date
    AND assignment_type = 'E' AND primary_assignment_flag = 'Y' AND effective_latest_change = 'Y'
    AND fte_value IS NOT NULL AND legal_entity_id IN (SELECT org_unit_id FROM emp)
), core AS (
  SELECT p.person_number, p.title, p.first_name, p.last_name, p.preferred_first_name, p.sex, p.date_of_birth,
         p.person_id, a.assignment_id, a.effective_start_date AS a_start, a.organization_id, a.position_id,
         a.location_id, a.business_function, a.full_part_time, a.assignment_status_type AS st, a.normal_hours,
         a.days_per_week, a.medical_day1, a.dental_day1, a.fte_value, sp.date_start,
         sp.period_of_service_id, sp.actual_termination_date AS term
  FROM p JOIN a ON a.person_id = p.person_id
  LEFT JOIN (SELECT DISTINCT * FROM service_periods) sp
    ON sp.period_of_service_id = a.period_of_service_id AND sp.person_id = p.person_id
), kept AS (
  SELECT * FROM core
  WHERE (st = 'ACTIVE' AND (term IS NULL OR term <= DATE '2025-03-14' + 180))
     OR (st <> 'ACTIVE' AND term BETWEEN DATE '2025-03-14' - 30 AND DATE '2025-03-14' + 180)
),
wide AS (
  SELECT k.*, e.email_address, s.salary_amount, ad.address_line_1, ad.address_line_2, ad.town_or_city, ad.region_2,
         ad.country, ad.postal_code
  FROM kept k
  LEFT JOIN (SELECT DISTINCT * FROM emails WHERE email_type = 'W1') e ON e.person_id = k.person_id
  LEFT JOIN (SELECT DISTINCT * FROM salaries WHERE DATE '2025-03-14' BETWEEN date_from AND date_to) s
    ON s.person_id = k.person_id
  LEFT JOIN (SELECT DISTINCT * FROM addresses
             WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date) ad
    ON ad.person_id = k.person_id
), o AS (SELECT DISTINCT * FROM org_units WHERE language = 'US'),
named AS (
  SELECT r.*, d.name AS dept, ps.name AS pos, l.name AS loc
  FROM wide r
  LEFT JOIN o d ON d.unit_kind = 'DEPARTMENT' AND d.org_unit_id = r.organization_id
    AND r.a_start BETWEEN d.effective_start_date AND d.effective_end_date
  LEFT JOIN o ps ON ps.unit_kind = 'POSITION' AND ps.org_unit_id = r.position_id
    AND r.a_start BETWEEN ps.effective_start_date AND ps.effective_end_date
  LEFT JOIN o l ON l.unit_kind = 'LOCATION' AND l.org_unit_id = r.location_id
    AND r.a_start BETWEEN l.effective_start_date AND l.effective_end_date
), lk AS (
  SELECT lookup_type, lookup_code, CASE WHEN count(*) > 1 THEN error('ambiguous code ' || lookup_code)
                                        ELSE min(meaning) END AS m
  FROM (SELECT DISTINCT * FROM lookups) WHERE enabled_flag = 'Y' AND language = 'US'
  GROUP BY lookup_type, lookup_code
), ints AS (
  SELECT n.*, gs.m AS gender, gc.m AS country_name,
         CAST(round(coalesce(n.normal_hours, 0) * 10000) AS HUGEINT) AS h4,
         CAST(round(n.days_per_week * 10000) AS HUGEINT) AS d4,
         CAST(round(round(n.normal_hours, 1) * 10) AS HUGEINT) AS h1x,
         CAST(round(n.salary_amount * 100) AS HUGEINT) AS s2
  FROM named n
  LEFT JOIN lk gs ON gs.lookup_type = 'PER_SEX_CODES' AND gs.lookup_code = n.sex
  LEFT JOIN lk gc ON gc.lookup_type = 'COUNTRY_NAMES' AND gc.lookup_code = n.country
), rates AS (
  SELECT i.*,
         -- hours per day truncated to 2 places, straight from h/d: floor(100 h4 / d4)
         CASE WHEN d4 > 0 THEN (100 * h4) // d4 END AS t100,
         -- hours per day rounded to 4 places, then truncated to 2
         CASE WHEN d4 > 0 THEN ((2 * h4 * 10000 + d4) // (2 * d4)) // 100 END AS avg100
  FROM ints i
)
SELECT person_number AS EmployeeNumber, title AS Title, first_name AS FirstName, last_name AS Surname,
       preferred_first_name AS PreferredName, email_address AS Email, gender AS Gender,
       strftime(date_of_birth, '%d/%m/%Y') AS Birthdate, strftime(date_start, '%d/%m/%Y') AS GroupStartDate,
       strftime(a_start, '%d/%m/%Y') AS StartDate, pos AS JobTitle, dept AS Company, loc AS Location,
       business_function AS Department,
       CASE WHEN full_part_time IS NULL THEN NULL
            ELSE list_aggregate(list_transform(string_split(replace(full_part_time, '_', ' '), ' '),
                                               lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' ') END AS EmploymentType,
       CASE WHEN st = 'ACTIVE' THEN 'Active' ELSE 'Inactive' END AS EmployeeStatus,
       CAST(salary_amount AS DECIMAL(18, 2)) AS SalaryAmount,
       CAST(round(normal_hours, 1) AS DECIMAL(10, 1)) AS ContractualHours,
       CASE WHEN full_part_time = 'PART_TIME' THEN CAST(days_per_week AS DECIMAL(10, 4)) END AS DaysPerWeek,
       CASE WHEN full_part_time = 'PART_TIME' AND d4 > 0 THEN CAST(avg100 AS DECIMAL(20, 0)) / 100 END::DECIMAL(10, 2)
         AS AverageHoursPerDay,
       CASE WHEN full_part_time = 'PART_TIME' AND d4 > 0 AND h1x > 0 AND s2 <> 0
            -- s / 52 / h1 * t = (s2 / 100) * (t100 / 100) / (52 * h1x / 10), to cents
            THEN CAST((2 * s2 * t100 * 10 + 52 * h1x * 100) // (2 * 52 * h1x * 100) AS DECIMAL(38, 0)) / 100 END
         ::DECIMAL(18, 2) AS HolidayCostPerDay,
       CASE WHEN h1x > 0 AND s2 IS NOT NULL
            -- 37.5 * s / h1 = 375 * s2 / (100 * h1x), which is 375 * s2 / h1x in cents
            THEN CAST((2 * 375 * s2 + h1x) // (2 * h1x) AS DECIMAL(38, 0)) / 100 END::DECIMAL(18, 2)
         AS FTESalary,
       address_line_1 AS Address1, address_line_2 AS Address2, town_or_city AS City, region_2 AS County,
       country_name AS Country, postal_code AS Postcode,
       CASE WHEN loc IS NULL THEN NULL WHEN loc = 'Dublin' THEN 'IRL' ELSE 'GBR' END AS CountryIdentifier,
       CASE medical_day1 WHEN 'Y' THEN 'TRUE' WHEN 'N' THEN 'FALSE' END AS PMIBenefitsDay1,
       CASE dental_day1 WHEN 'Y' THEN 'TRUE' WHEN 'N' THEN 'FALSE' END AS DentalBenefitsDay1,
       strftime(term, '%d/%m/%Y') AS LeaveDate, CAST(fte_value AS DECIMAL(10, 4)) AS FTE
FROM rates

) c GROUP BY EmployeeNumber)
SELECT coalesce(o.EmployeeNumber, n.EmployeeNumber) AS EmployeeNumber,
       CASE WHEN o.EmployeeNumber IS NULL THEN 'ADDED' WHEN n.EmployeeNumber IS NULL THEN 'REMOVED'
            ELSE 'CHANGED' END AS change
FROM o FULL OUTER JOIN n ON o.EmployeeNumber = n.EmployeeNumber
WHERE o.EmployeeNumber IS NULL OR n.EmployeeNumber IS NULL OR o.r IS DISTINCT FROM n.r
