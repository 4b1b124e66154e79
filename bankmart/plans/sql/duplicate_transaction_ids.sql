WITH t AS (
    SELECT *, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS d FROM bank_transactions
), v AS (
    SELECT transaction_id, count(*) AS n FROM (
        SELECT DISTINCT transaction_id, date, account_id, customer_id, type, amount, channel, status
        FROM bank_transactions) GROUP BY transaction_id
)
SELECT t.transaction_id, count(*) AS copies, any_value(v.n) AS versions,
       min(t.d) AS first_date, max(t.d) AS last_date
FROM t JOIN v USING (transaction_id)
GROUP BY t.transaction_id
HAVING count(*) > 1
