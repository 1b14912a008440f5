-- People of an allowed type (any date) with a row ending on or after 2025-03-14 who are nobody's contact.
SELECT DISTINCT person_id FROM persons
WHERE person_id IN (SELECT person_id FROM persons WHERE system_person_type IN ('EMP', 'CWK', 'PWK', 'EX_EMP'))
  AND person_id IN (SELECT person_id FROM persons WHERE effective_end_date >= DATE '2025-03-14')
  AND person_id NOT IN (SELECT contact_of_person_id FROM persons WHERE contact_of_person_id IS NOT NULL)
