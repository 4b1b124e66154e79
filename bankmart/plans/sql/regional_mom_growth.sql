-- needs: fact
WITH m AS (
    SELECT region, strftime(date, '%Y-%m') AS month,
           CAST(sum(CASE WHEN type IN ('Deposit','Loan Payment','Fee','Interest') THEN amount ELSE 0 END)
                AS DECIMAL(22,2)) AS revenue
    FROM fact GROUP BY 1, 2
), p AS (
    SELECT *, lag(revenue) OVER (PARTITION BY region ORDER BY month) AS prev_revenue FROM m
)
SELECT region, month, revenue, prev_revenue,
       CASE WHEN prev_revenue <> 0 THEN CAST(CAST(
           sign(revenue - prev_revenue) * sign(prev_revenue)
           * ((2 * abs(CAST((revenue - prev_revenue) * 100 AS HUGEINT)) * 10000
               + abs(CAST(prev_revenue * 100 AS HUGEINT)))
              // (2 * abs(CAST(prev_revenue * 100 AS HUGEINT))))
           AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) END AS growth_pct
FROM p
