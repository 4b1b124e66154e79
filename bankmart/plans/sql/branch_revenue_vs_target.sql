-- needs: fact, targets
WITH a AS (
    SELECT strftime(date, '%Y-%m') AS month, branch, CAST(sum(amount) AS DECIMAL(22,2)) AS actual
    FROM fact WHERE type IN ('Deposit','Loan Payment','Fee','Interest') GROUP BY 1, 2
), j AS (
    SELECT t.month, t.branch, t.region, CAST(coalesce(a.actual, 0) AS DECIMAL(22,2)) AS actual_revenue,
           t.revenue_target
    FROM targets t LEFT JOIN a ON a.month = t.month AND a.branch = t.branch
)
SELECT month, branch, region, actual_revenue, revenue_target,
       CASE WHEN revenue_target <> 0 THEN CAST(CAST(
           sign(actual_revenue) * sign(revenue_target)
           * ((2 * abs(CAST(actual_revenue * 100 AS HUGEINT)) * 1000
               + abs(CAST(revenue_target * 100 AS HUGEINT)))
              // (2 * abs(CAST(revenue_target * 100 AS HUGEINT))))
           AS DECIMAL(38,0)) / 10 AS DECIMAL(20,1)) END AS achievement_pct,
       CAST(actual_revenue - revenue_target AS DECIMAL(22,2)) AS variance
FROM j
