-- needs: fact, cust_cur
WITH a AS (
    SELECT strftime(f.date, '%Y') || '-Q' || CAST(quarter(f.date) AS VARCHAR) AS quarter,
           CASE WHEN c.customer_id IS NULL THEN 'Unknown'
                WHEN CAST(c.age AS INTEGER) <= 25 THEN '18-25'
                WHEN CAST(c.age AS INTEGER) <= 40 THEN '26-40'
                WHEN CAST(c.age AS INTEGER) <= 60 THEN '41-60' ELSE '60+' END AS age_group,
           f.channel
    FROM fact f LEFT JOIN cust_cur c ON f.customer_id = c.customer_id
), g AS (
    SELECT quarter, age_group, channel, count(*) AS transactions FROM a GROUP BY 1, 2, 3
)
SELECT quarter, age_group, channel, transactions,
       CAST(CAST((2 * transactions * 1000 + sum(transactions) OVER (PARTITION BY quarter, age_group))
                 // (2 * sum(transactions) OVER (PARTITION BY quarter, age_group))
            AS DECIMAL(38,0)) / 10 AS DECIMAL(20,1)) AS share_pct
FROM g
