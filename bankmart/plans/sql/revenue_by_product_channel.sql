-- needs: fact
WITH g AS (
    SELECT product, channel, count(*) AS transaction_count,
           CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
    FROM fact WHERE type IN ('Deposit','Loan Payment','Fee','Interest')
    GROUP BY product, channel
)
SELECT product, channel, transaction_count, total_amount,
       CAST(CAST(sign(total_amount) * ((2 * abs(CAST(total_amount * 100 AS HUGEINT)) + transaction_count)
            // (2 * transaction_count)) AS DECIMAL(38,0)) / 100 AS DECIMAL(22,2))
           AS avg_transaction_value
FROM g
ORDER BY total_amount DESC, product ASC NULLS LAST, channel ASC NULLS LAST
