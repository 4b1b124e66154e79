SELECT 'customers' AS table_name, 'age' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(age, '-?[0-9]+'), false)) AS bad_values,
       true AS fatal
FROM customers
UNION ALL
SELECT 'customers', 'join_date', count(*),
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(join_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                        AND try_strptime(join_date, '%Y-%m-%d') IS NOT NULL, false)), true
FROM customers
UNION ALL
SELECT 'accounts', 'balance', count(*),
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(balance, '-?[0-9]+(\.[0-9]+)?'), false)), true
FROM accounts
UNION ALL
SELECT 'accounts', 'interest_rate', count(*),
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(interest_rate, '-?[0-9]+(\.[0-9]+)?'), false)), true
FROM accounts
UNION ALL
SELECT 'accounts', 'open_date', count(*),
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(open_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                        AND try_strptime(open_date, '%Y-%m-%d') IS NOT NULL, false)), false
FROM accounts
UNION ALL
SELECT 'bank_transactions', 'date', count(*),
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                        AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false)), true
FROM bank_transactions
UNION ALL
SELECT 'bank_transactions', 'amount', count(*),
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?'), false)), true
FROM bank_transactions WHERE status IS DISTINCT FROM 'Failed'
