-- needs: fact
WITH g AS (
    SELECT channel, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
    FROM fact GROUP BY channel
)
SELECT channel, transactions,
       CAST(CAST(((2 * transactions * 1000 * 100 + (SELECT count(*) FROM fact) * 100)
            // (2 * (SELECT count(*) FROM fact) * 100)) AS DECIMAL(38,0)) / 10 AS DECIMAL(20,1))
           AS channel_share_pct,
       total_amount
FROM g
ORDER BY transactions DESC, channel ASC NULLS LAST
