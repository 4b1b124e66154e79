-- needs: acc_cur
WITH b AS (
    SELECT product, CAST(balance AS DECIMAL(38,18)) AS exact FROM acc_cur
)
SELECT product,
       CASE WHEN exact < 0 THEN 'Negative' WHEN exact < 5000 THEN '<5k'
            WHEN exact < 50000 THEN '<50k' ELSE '50k+' END AS balance_band,
       count(*) AS accounts,
       CAST(sum(CAST(round(exact, 2) AS DECIMAL(18,2))) AS DECIMAL(22,2)) AS total_balance,
       min(CAST(round(exact, 2) AS DECIMAL(18,2))) AS min_balance,
       max(CAST(round(exact, 2) AS DECIMAL(18,2))) AS max_balance
FROM b GROUP BY 1, 2
