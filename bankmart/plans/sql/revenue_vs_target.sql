-- needs: monthly, targets
WITH pairs AS (
    SELECT DISTINCT m.month, m.total_revenue AS actual_revenue, t.revenue_target
    FROM monthly m JOIN targets t ON m.month = t.month
)
SELECT month, actual_revenue, revenue_target,
       CASE WHEN revenue_target <> 0 THEN CAST(CAST(
           sign(actual_revenue) * sign(revenue_target)
           * ((2 * abs(CAST(actual_revenue * 100 AS HUGEINT)) * 1000
               + abs(CAST(revenue_target * 100 AS HUGEINT)))
              // (2 * abs(CAST(revenue_target * 100 AS HUGEINT))))
           AS DECIMAL(38,0)) / 10 AS DECIMAL(20,1)) END AS achievement_pct,
       CAST(actual_revenue - revenue_target AS DECIMAL(22,2)) AS variance
FROM pairs
ORDER BY month, revenue_target
