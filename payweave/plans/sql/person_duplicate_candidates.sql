-- Person pairs sharing a normalised GLOBAL first name, last name and birth date (earliest shared date).
WITH k AS (
  SELECT DISTINCT person_id, lower(regexp_replace(trim(first_name), ' +', ' ', 'g')) AS f,
         lower(regexp_replace(trim(last_name), ' +', ' ', 'g')) AS l, date_of_birth
  FROM persons WHERE name_type = 'GLOBAL' AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND date_of_birth IS NOT NULL
)
SELECT a.person_id AS person_id_1, b.person_id AS person_id_2, min(a.date_of_birth) AS date_of_birth
FROM k a JOIN k b ON a.f = b.f AND a.l = b.l AND a.date_of_birth = b.date_of_birth AND a.person_id < b.person_id
GROUP BY 1, 2
