-- needs: fact
SELECT strftime(date, '%Y-%m') AS month, type, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       coalesce(type IN ('Deposit','Loan Payment','Fee','Interest'), false) AS is_revenue
FROM fact GROUP BY 1, 2
