-- needs: fact
WITH b AS (
    SELECT strftime(date, '%Y-%m') AS month, region, branch,
           CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS transactions
    FROM fact
    WHERE type IN ('Deposit','Loan Payment','Fee','Interest')
    GROUP BY 1, 2, 3
), r AS (
    SELECT *,
           rank() OVER (PARTITION BY month, region ORDER BY revenue DESC) AS revenue_rank,
           sum(revenue) OVER (PARTITION BY month, region) AS region_revenue
    FROM b
)
SELECT month, region, branch, revenue, transactions, revenue_rank,
       CASE WHEN region_revenue <> 0 THEN CAST(CAST(
           sign(revenue) * sign(region_revenue)
           * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) * 1000
               + abs(CAST(region_revenue * 100 AS HUGEINT)))
              // (2 * abs(CAST(region_revenue * 100 AS HUGEINT))))
           AS DECIMAL(38,0)) / 10 AS DECIMAL(20,1)) END AS region_share_pct
FROM r
