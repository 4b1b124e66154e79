-- needs: fact, cust_cur
SELECT CASE WHEN CAST(c.age AS INTEGER) <= 25 THEN '18-25'
            WHEN CAST(c.age AS INTEGER) <= 40 THEN '26-40'
            WHEN CAST(c.age AS INTEGER) <= 60 THEN '41-60' ELSE '60+' END AS age_group,
       CAST(sum(f.amount) AS DECIMAL(22,2)) AS revenue,
       count(*) AS transactions,
       count(DISTINCT f.customer_id) AS customers
FROM fact f JOIN cust_cur c ON f.customer_id = c.customer_id
WHERE f.type IN ('Deposit','Loan Payment','Fee','Interest')
GROUP BY 1
