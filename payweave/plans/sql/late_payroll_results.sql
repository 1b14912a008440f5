-- Results created more than 7 days after midnight of their submission date, per period and element.
WITH r AS (SELECT DISTINCT * FROM pay_results),
l AS (SELECT time_period_id, element_type_id,
             floor(epoch(creation_ts - CAST(process_sub_date AS TIMESTAMP)) / 86400) AS d
      FROM r WHERE creation_ts > CAST(process_sub_date + 7 AS TIMESTAMP))
SELECT time_period_id, element_type_id, CAST(count(*) AS BIGINT) AS late_rows, CAST(max(d) AS INTEGER) AS max_delay_days
FROM l GROUP BY ALL
