-- needs: cust_cur
WITH m AS (
    SELECT strftime(CAST(strptime(join_date, '%Y-%m-%d') AS DATE), '%Y-%m') AS month, branch,
           count(*) AS new_customers
    FROM cust_cur GROUP BY 1, 2
)
SELECT month, branch, new_customers,
       sum(new_customers) OVER (PARTITION BY branch ORDER BY month
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative_customers
FROM m
