-- Pairs of distinct element entries of one person and element whose validity intervals share a day.
WITH e AS (SELECT DISTINCT * FROM element_entries)
SELECT a.person_id, a.element_type_id, a.element_entry_id AS entry_id_1, b.element_entry_id AS entry_id_2,
       greatest(a.effective_start_date, b.effective_start_date) AS overlap_start,
       least(a.effective_end_date, b.effective_end_date) AS overlap_end,
       CAST(least(a.effective_end_date, b.effective_end_date)
            - greatest(a.effective_start_date, b.effective_start_date) + 1 AS INTEGER) AS overlap_days
FROM e a JOIN e b ON a.person_id = b.person_id AND a.element_type_id = b.element_type_id
  AND a.element_entry_id < b.element_entry_id
  AND a.effective_start_date <= b.effective_end_date AND b.effective_start_date <= a.effective_end_date
