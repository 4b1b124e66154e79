-- needs: fact
SELECT strftime(date, '%Y-%m') AS month, branch,
       CAST(sum(CASE WHEN type IN ('Deposit','Loan Payment','Fee','Interest') THEN amount ELSE 0 END)
            AS DECIMAL(22,2)) AS total_revenue,
       count(*) AS total_transactions,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)
           AS active_customers
FROM fact GROUP BY 1, 2
