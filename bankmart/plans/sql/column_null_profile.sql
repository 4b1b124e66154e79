SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE customer_id IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(customer_id, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT customer_id) AS distinct_values
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'name' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE name IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(name, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT name) AS distinct_values
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'segment' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE segment IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(segment, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT segment) AS distinct_values
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'age' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE age IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(age, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT age) AS distinct_values
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'region' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE region IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(region, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT region) AS distinct_values
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'branch' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE branch IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(branch, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT branch) AS distinct_values
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'join_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE join_date IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(join_date, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT join_date) AS distinct_values
FROM customers
UNION ALL
SELECT 'accounts' AS table_name, 'account_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE account_id IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(account_id, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT account_id) AS distinct_values
FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'customer_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE customer_id IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(customer_id, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT customer_id) AS distinct_values
FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'product' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE product IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(product, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT product) AS distinct_values
FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'balance' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE balance IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(balance, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT balance) AS distinct_values
FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'interest_rate' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE interest_rate IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(interest_rate, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT interest_rate) AS distinct_values
FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'open_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE open_date IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(open_date, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT open_date) AS distinct_values
FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'status' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE status IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(status, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT status) AS distinct_values
FROM accounts
UNION ALL
SELECT 'bank_transactions' AS table_name, 'transaction_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE transaction_id IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(transaction_id, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT transaction_id) AS distinct_values
FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE date IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(date, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT date) AS distinct_values
FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'account_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE account_id IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(account_id, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT account_id) AS distinct_values
FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'customer_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE customer_id IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(customer_id, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT customer_id) AS distinct_values
FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'type' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE type IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(type, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT type) AS distinct_values
FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'amount' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE amount IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(amount, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT amount) AS distinct_values
FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'channel' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE channel IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(channel, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT channel) AS distinct_values
FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'status' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE status IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(status, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT status) AS distinct_values
FROM bank_transactions
UNION ALL
SELECT 'branch_targets' AS table_name, 'month' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE month IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(month, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT month) AS distinct_values
FROM branch_targets
UNION ALL
SELECT 'branch_targets' AS table_name, 'branch' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE branch IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(branch, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT branch) AS distinct_values
FROM branch_targets
UNION ALL
SELECT 'branch_targets' AS table_name, 'region' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE region IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(region, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT region) AS distinct_values
FROM branch_targets
UNION ALL
SELECT 'branch_targets' AS table_name, 'revenue_target' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE revenue_target IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(revenue_target, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT revenue_target) AS distinct_values
FROM branch_targets
UNION ALL
SELECT 'branch_targets' AS table_name, 'new_accounts_target' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE new_accounts_target IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(new_accounts_target, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT new_accounts_target) AS distinct_values
FROM branch_targets
UNION ALL
SELECT 'branch_targets' AS table_name, 'loan_disbursement_target' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE loan_disbursement_target IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(loan_disbursement_target, '[\s\x{00A0}]*')) AS blanks,
       count(DISTINCT loan_disbursement_target) AS distinct_values
FROM branch_targets
