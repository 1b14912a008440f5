-- Rows at each person's latest primary start date, kept when of type E, C or P and open on 2025-03-14.
WITH a AS (SELECT DISTINCT * FROM assignments WHERE effective_latest_change = 'Y' AND primary_flag = 'Y'),
mx AS (SELECT person_id, max(effective_start_date) AS m FROM a GROUP BY person_id)
SELECT a.person_id, a.assignment_id, a.effective_start_date, a.effective_sequence, a.assignment_type
FROM a JOIN mx ON mx.person_id = a.person_id AND a.effective_start_date = mx.m
WHERE a.assignment_type IN ('E', 'C', 'P') AND a.effective_end_date >= DATE '2025-03-14'
