-- Codes with several enabled rows, and ledger meanings with several rows, per type and language.
WITH l AS (SELECT DISTINCT * FROM lookups)
SELECT 'CODE' AS kind, lookup_type, language, lookup_code AS value, CAST(count(*) AS BIGINT) AS rows
FROM l WHERE enabled_flag = 'Y' GROUP BY lookup_type, lookup_code, language HAVING count(*) > 1
UNION ALL
SELECT 'MEANING', lookup_type, language, meaning, CAST(count(*) AS BIGINT)
FROM l WHERE lookup_type = 'LEDGER_ACCOUNT_MAP' GROUP BY lookup_type, meaning, language HAVING count(*) > 1
