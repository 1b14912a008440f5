-- Rows read and written per HR table when blank text becomes null and exact repeats are dropped.
WITH c AS (
SELECT 'persons' AS table_name, (SELECT count(*) FROM persons) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT person_id, CASE WHEN trim(person_number) = '' THEN NULL ELSE person_number END, effective_start_date, effective_end_date, CASE WHEN trim(name_type) = '' THEN NULL ELSE name_type END, CASE WHEN trim(title) = '' THEN NULL ELSE title END, CASE WHEN trim(first_name) = '' THEN NULL ELSE first_name END, CASE WHEN trim(middle_name) = '' THEN NULL ELSE middle_name END, CASE WHEN trim(last_name) = '' THEN NULL ELSE last_name END, CASE WHEN trim(preferred_first_name) = '' THEN NULL ELSE preferred_first_name END, CASE WHEN trim(preferred_surname) = '' THEN NULL ELSE preferred_surname END, CASE WHEN trim(sex) = '' THEN NULL ELSE sex END, date_of_birth, CASE WHEN trim(system_person_type) = '' THEN NULL ELSE system_person_type END, contact_of_person_id FROM persons)) AS rows_written
UNION ALL
SELECT 'addresses' AS table_name, (SELECT count(*) FROM addresses) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT address_id, person_id, CASE WHEN trim(address_type) = '' THEN NULL ELSE address_type END, CASE WHEN trim(address_line_1) = '' THEN NULL ELSE address_line_1 END, CASE WHEN trim(address_line_2) = '' THEN NULL ELSE address_line_2 END, CASE WHEN trim(town_or_city) = '' THEN NULL ELSE town_or_city END, CASE WHEN trim(region_2) = '' THEN NULL ELSE region_2 END, CASE WHEN trim(country) = '' THEN NULL ELSE country END, CASE WHEN trim(postal_code) = '' THEN NULL ELSE postal_code END, creation_date, effective_start_date, effective_end_date FROM addresses)) AS rows_written
UNION ALL
SELECT 'emails' AS table_name, (SELECT count(*) FROM emails) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT email_address_id, person_id, CASE WHEN trim(email_type) = '' THEN NULL ELSE email_type END, CASE WHEN trim(email_address) = '' THEN NULL ELSE email_address END, date_from, date_to FROM emails)) AS rows_written
UNION ALL
SELECT 'service_periods' AS table_name, (SELECT count(*) FROM service_periods) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT period_of_service_id, person_id, legal_entity_id, date_start, actual_termination_date, last_working_date, CASE WHEN trim(contact_after_leaving) = '' THEN NULL ELSE contact_after_leaving END FROM service_periods)) AS rows_written
UNION ALL
SELECT 'assignments' AS table_name, (SELECT count(*) FROM assignments) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT assignment_id, person_id, period_of_service_id, payroll_relationship_id, CASE WHEN trim(assignment_number) = '' THEN NULL ELSE assignment_number END, CASE WHEN trim(assignment_type) = '' THEN NULL ELSE assignment_type END, CASE WHEN trim(assignment_status_type) = '' THEN NULL ELSE assignment_status_type END, CASE WHEN trim(primary_flag) = '' THEN NULL ELSE primary_flag END, CASE WHEN trim(primary_assignment_flag) = '' THEN NULL ELSE primary_assignment_flag END, CASE WHEN trim(effective_latest_change) = '' THEN NULL ELSE effective_latest_change END, effective_sequence, CASE WHEN trim(legislation_code) = '' THEN NULL ELSE legislation_code END, CASE WHEN trim(full_part_time) = '' THEN NULL ELSE full_part_time END, normal_hours, days_per_week, CASE WHEN trim(business_function) = '' THEN NULL ELSE business_function END, CASE WHEN trim(medical_day1) = '' THEN NULL ELSE medical_day1 END, CASE WHEN trim(dental_day1) = '' THEN NULL ELSE dental_day1 END, organization_id, position_id, location_id, legal_entity_id, manager_assignment_id, fte_value, effective_start_date, effective_end_date FROM assignments)) AS rows_written
UNION ALL
SELECT 'salaries' AS table_name, (SELECT count(*) FROM salaries) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT salary_id, person_id, assignment_id, salary_amount, CASE WHEN trim(currency_code) = '' THEN NULL ELSE currency_code END, date_from, date_to FROM salaries)) AS rows_written
UNION ALL
SELECT 'element_entries' AS table_name, (SELECT count(*) FROM element_entries) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT element_entry_id, person_id, assignment_id, element_type_id, CASE WHEN trim(entry_type) = '' THEN NULL ELSE entry_type END, effective_start_date, effective_end_date FROM element_entries)) AS rows_written
UNION ALL
SELECT 'org_units' AS table_name, (SELECT count(*) FROM org_units) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT org_unit_id, CASE WHEN trim(unit_kind) = '' THEN NULL ELSE unit_kind END, CASE WHEN trim(name) = '' THEN NULL ELSE name END, CASE WHEN trim(language) = '' THEN NULL ELSE language END, effective_start_date, effective_end_date FROM org_units)) AS rows_written
UNION ALL
SELECT 'lookups' AS table_name, (SELECT count(*) FROM lookups) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT CASE WHEN trim(lookup_type) = '' THEN NULL ELSE lookup_type END, CASE WHEN trim(lookup_code) = '' THEN NULL ELSE lookup_code END, CASE WHEN trim(meaning) = '' THEN NULL ELSE meaning END, CASE WHEN trim(description) = '' THEN NULL ELSE description END, CASE WHEN trim(tag) = '' THEN NULL ELSE tag END, CASE WHEN trim(enabled_flag) = '' THEN NULL ELSE enabled_flag END, CASE WHEN trim(language) = '' THEN NULL ELSE language END, CASE WHEN trim(source_lang) = '' THEN NULL ELSE source_lang END FROM lookups)) AS rows_written
UNION ALL
SELECT 'pay_elements' AS table_name, (SELECT count(*) FROM pay_elements) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT element_type_id, CASE WHEN trim(element_name) = '' THEN NULL ELSE element_name END, CASE WHEN trim(classification_name) = '' THEN NULL ELSE classification_name END, input_names, object_groups, CASE WHEN trim(language) = '' THEN NULL ELSE language END, CASE WHEN trim(source_lang) = '' THEN NULL ELSE source_lang END, effective_start_date, effective_end_date FROM pay_elements)) AS rows_written
UNION ALL
SELECT 'balances' AS table_name, (SELECT count(*) FROM balances) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT payroll_rel_action_id, assignment_id, balance_type_id, CASE WHEN trim(balance_name) = '' THEN NULL ELSE balance_name END, balance_dimension_id, CASE WHEN trim(dimension_name) = '' THEN NULL ELSE dimension_name END, CASE WHEN trim(legislation_code) = '' THEN NULL ELSE legislation_code END, balance_value, person_id, payroll_relationship_id, time_period_id, period_end_date, CASE WHEN trim(action_status) = '' THEN NULL ELSE action_status END FROM balances)) AS rows_written
)
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_written AS BIGINT) AS rows_written,
       CAST(rows_read - rows_written AS BIGINT) AS repeats_dropped
FROM c
