-- Distinct result rows with the parsed amount and the unparseable-value flag.
SELECT *, CASE WHEN regexp_full_match(trim(result_value), '-?[0-9]+([.][0-9]+)?') THEN CAST(trim(result_value) AS DECIMAL(38, 6)) END AS value_num,
       coalesce(input_name <> 'Reference' AND result_value IS NOT NULL AND trim(result_value) <> ''
                AND NOT regexp_full_match(trim(result_value), '-?[0-9]+([.][0-9]+)?'), false) AS bad_value
FROM (SELECT DISTINCT * FROM pay_results)
