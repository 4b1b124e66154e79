-- needs: fact
SELECT customer_id, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_value,
       CAST(sum(CASE WHEN type IN ('Deposit','Loan Payment','Fee','Interest') THEN amount ELSE 0 END)
            AS DECIMAL(22,2)) AS revenue,
       min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT account_id) AS accounts_used,
       count(DISTINCT channel) AS channels_used
FROM fact WHERE customer_id IS NOT NULL
GROUP BY customer_id
