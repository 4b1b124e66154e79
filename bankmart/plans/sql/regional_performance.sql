-- needs: fact
WITH g AS (
    SELECT region, count(DISTINCT customer_id) AS active_customers,
           count(*) AS total_transactions,
           CAST(sum(amount) AS DECIMAL(22,2)) AS total_revenue
    FROM fact WHERE type IN ('Deposit','Loan Payment','Fee','Interest')
    GROUP BY region
)
SELECT region, active_customers, total_transactions, total_revenue,
       CAST(CAST(sign(total_revenue) * ((2 * abs(CAST(total_revenue * 100 AS HUGEINT)) + total_transactions)
            // (2 * total_transactions)) AS DECIMAL(38,0)) / 100 AS DECIMAL(22,2)) AS avg_tx_value
FROM g
ORDER BY total_revenue DESC, region ASC NULLS LAST
