-- needs: monthly, targets
WITH t AS (
    SELECT month, CAST(sum(revenue_target) AS DECIMAL(22,2)) AS total_target, count(*) AS branches
    FROM targets GROUP BY month
), j AS (
    SELECT t.month, CAST(coalesce(m.total_revenue, 0) AS DECIMAL(22,2)) AS actual_revenue,
           t.total_target, t.branches
    FROM t LEFT JOIN monthly m ON m.month = t.month
)
SELECT month, actual_revenue, total_target,
       CASE WHEN total_target <> 0 THEN CAST(CAST(
           sign(actual_revenue) * sign(total_target)
           * ((2 * abs(CAST(actual_revenue * 100 AS HUGEINT)) * 1000
               + abs(CAST(total_target * 100 AS HUGEINT)))
              // (2 * abs(CAST(total_target * 100 AS HUGEINT))))
           AS DECIMAL(38,0)) / 10 AS DECIMAL(20,1)) END AS achievement_pct,
       CAST(actual_revenue - total_target AS DECIMAL(22,2)) AS variance,
       branches
FROM j
