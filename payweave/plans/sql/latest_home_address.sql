-- Every HOME address row created at the person's newest HOME creation time.
WITH h AS (SELECT DISTINCT * FROM addresses WHERE address_type = 'HOME')
SELECT person_id, address_id, effective_start_date, postal_code, creation_date FROM h
WHERE creation_date = (SELECT max(h2.creation_date) FROM h h2 WHERE h2.person_id = h.person_id)
