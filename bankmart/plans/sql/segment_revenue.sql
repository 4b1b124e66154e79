-- needs: fact, dim_customer
SELECT d.segment, CAST(sum(f.amount) AS DECIMAL(22,2)) AS total_revenue
FROM fact f JOIN dim_customer d ON f.customer_id = d.customer_id
WHERE f.type IN ('Deposit','Loan Payment','Fee','Interest')
GROUP BY d.segment
