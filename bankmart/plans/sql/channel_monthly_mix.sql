-- needs: fact
WITH g AS (
    SELECT strftime(date, '%Y-%m') AS month, channel, count(*) AS transactions,
           CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
    FROM fact GROUP BY 1, 2
), t AS (
    SELECT *, sum(transactions) OVER (PARTITION BY month) AS month_rows FROM g
)
SELECT month, channel, transactions,
       CAST(CAST(((2 * transactions * 1000 + month_rows) // (2 * month_rows)) AS DECIMAL(38,0)) / 10
            AS DECIMAL(20,1)) AS share_pct,
       total_amount
FROM t
