-- Retro Pay Value results per period, element and retro component.
WITH r AS (SELECT DISTINCT *, CASE WHEN regexp_full_match(trim(result_value), '-?[0-9]+([.][0-9]+)?') THEN CAST(trim(result_value) AS DECIMAL(38, 6)) END AS v FROM pay_results
           WHERE retro_component_id IS NOT NULL AND input_name = 'Pay Value')
SELECT time_period_id, element_type_id, retro_component_id, CAST(count(*) AS BIGINT) AS result_rows,
       CAST(count(DISTINCT person_id) AS BIGINT) AS persons, CAST(sum(v) AS DECIMAL(38, 2)) AS total,
       CAST(count(*) FILTER (WHERE v < 0) AS BIGINT) AS negative_rows
FROM r GROUP BY ALL
