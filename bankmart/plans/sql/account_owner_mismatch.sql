-- needs: acc_cur
SELECT t.transaction_id, CAST(strptime(t.date, '%Y-%m-%d') AS DATE) AS date,
       t.account_id, t.customer_id, a.customer_id AS owner_customer_id
FROM bank_transactions t JOIN acc_cur a ON t.account_id = a.account_id
WHERE t.customer_id IS NOT NULL AND a.customer_id IS NOT NULL
  AND t.customer_id <> a.customer_id
