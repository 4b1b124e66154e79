-- needs: fact, acc_cur
SELECT f.account_id, count(*) AS transactions,
       CAST(sum(f.amount) AS DECIMAL(22,2)) AS total_amount,
       min(f.date) AS first_date, max(f.date) AS last_date
FROM fact f JOIN acc_cur a ON f.account_id = a.account_id
WHERE a.status = 'Dormant'
GROUP BY f.account_id
