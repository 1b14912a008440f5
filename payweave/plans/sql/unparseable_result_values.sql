-- Null, blank and unparseable non-reference values per element and input.
WITH r AS (SELECT DISTINCT * FROM pay_results WHERE input_name <> 'Reference'),
g AS (
  SELECT element_type_id, input_name,
         CAST(count(*) FILTER (WHERE result_value IS NULL) AS BIGINT) AS null_rows,
         CAST(count(*) FILTER (WHERE trim(result_value) = '') AS BIGINT) AS blank_rows,
         CAST(count(*) FILTER (WHERE trim(result_value) <> ''
                               AND NOT regexp_full_match(trim(result_value), '-?[0-9]+([.][0-9]+)?')) AS BIGINT) AS bad_rows
  FROM r GROUP BY element_type_id, input_name
)
SELECT * FROM g WHERE null_rows > 0 OR blank_rows > 0 OR bad_rows > 0
