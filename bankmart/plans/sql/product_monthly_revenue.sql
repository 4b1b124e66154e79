-- needs: fact
WITH g AS (
    SELECT strftime(date, '%Y-%m') AS month, product,
           CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS transactions
    FROM fact WHERE type IN ('Deposit','Loan Payment','Fee','Interest')
    GROUP BY 1, 2
)
SELECT month, product, revenue, transactions,
       CAST(CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + transactions)
            // (2 * transactions)) AS DECIMAL(38,0)) / 100 AS DECIMAL(22,2)) AS avg_value
FROM g
