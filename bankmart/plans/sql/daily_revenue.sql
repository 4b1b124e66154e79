-- needs: fact
SELECT date,
       CAST(sum(CASE WHEN type IN ('Deposit','Loan Payment','Fee','Interest') THEN amount ELSE 0 END)
            AS DECIMAL(22,2)) AS revenue,
       count(*) AS transactions, count(DISTINCT customer_id) AS active_customers
FROM fact GROUP BY date
