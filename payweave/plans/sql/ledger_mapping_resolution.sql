-- Ledger mapping lookups split into kind (BAL_% codes are balances), account, internal id and tag.
SELECT lookup_code, meaning, description,
       CASE WHEN lookup_code LIKE 'BAL_%' THEN 'BALANCE' ELSE 'ELEMENT' END AS kind,
       CASE WHEN instr(description, '|') > 1 THEN substr(description, 1, instr(description, '|') - 1) END AS Account,
       nullif(CASE WHEN instr(description, '|') = 0 THEN description
                   ELSE substr(description, instr(description, '|') + 1) END, '') AS Account_Internal_ID,
       tag, language
FROM (SELECT DISTINCT * FROM lookups) WHERE lookup_type = 'LEDGER_ACCOUNT_MAP'
