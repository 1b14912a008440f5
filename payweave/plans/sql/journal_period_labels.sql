-- Batch id (MMyyyy of the period end less 7 months, then 99), dd/MM/yyyy date and 'Mon yy UK Payroll' memo.
SELECT DISTINCT time_period_id, period_end_date,
       strftime(CAST(period_end_date - INTERVAL 7 MONTH AS DATE), '%m%Y') || '99' AS External_Id,
       strftime(period_end_date, '%d/%m/%Y') AS Date,
       strftime(period_end_date, '%b %y') || ' UK Payroll' AS Line_Memo
FROM pay_results
