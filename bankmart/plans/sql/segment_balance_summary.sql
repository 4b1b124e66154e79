-- needs: acc_cur, cust_cur
WITH a AS (
    SELECT acc.product,
           CASE WHEN cust.customer_id IS NULL THEN 'Unknown'
                ELSE regexp_replace(cust.segment, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') END
               AS segment,
           CAST(round(CAST(acc.balance AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) AS balance
    FROM acc_cur acc LEFT JOIN cust_cur cust ON acc.customer_id = cust.customer_id
), g AS (
    SELECT segment, product, count(*) AS accounts,
           CAST(sum(balance) AS DECIMAL(22,2)) AS total_balance
    FROM a GROUP BY 1, 2
)
SELECT segment, product, accounts, total_balance,
       CAST(CAST(sign(total_balance) * ((2 * abs(CAST(total_balance * 100 AS HUGEINT)) + accounts)
            // (2 * accounts)) AS DECIMAL(38,0)) / 100 AS DECIMAL(22,2)) AS avg_balance
FROM g
