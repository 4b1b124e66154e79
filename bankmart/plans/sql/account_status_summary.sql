-- needs: dim_account
WITH g AS (
    SELECT product, status, count(*) AS account_count,
           CAST(sum(balance) AS DECIMAL(22,2)) AS total_balance
    FROM dim_account GROUP BY product, status
)
SELECT product, status, account_count, total_balance,
       CAST(CAST(sign(total_balance) * ((2 * abs(CAST(total_balance * 100 AS HUGEINT)) + account_count)
            // (2 * account_count)) AS DECIMAL(38,0)) / 100 AS DECIMAL(22,2)) AS avg_balance
FROM g
ORDER BY product ASC NULLS LAST, status ASC NULLS LAST
