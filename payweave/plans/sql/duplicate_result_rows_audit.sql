-- Result keys delivered more than once, with the number of distinct whole-row versions.
WITH v AS (SELECT *, count(*) AS c FROM pay_results GROUP BY ALL)
SELECT run_result_id, input_name, CAST(sum(c) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS distinct_versions
FROM v GROUP BY run_result_id, input_name HAVING sum(c) > 1
