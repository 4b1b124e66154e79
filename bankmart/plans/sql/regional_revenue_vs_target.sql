-- needs: fact, targets
WITH t AS (
    SELECT month, region, CAST(sum(revenue_target) AS DECIMAL(22,2)) AS region_target
    FROM targets GROUP BY 1, 2
), a AS (
    SELECT strftime(date, '%Y-%m') AS month, region, CAST(sum(amount) AS DECIMAL(22,2)) AS actual
    FROM fact WHERE type IN ('Deposit','Loan Payment','Fee','Interest') GROUP BY 1, 2
), j AS (
    SELECT t.month, t.region, CAST(coalesce(a.actual, 0) AS DECIMAL(22,2)) AS actual_revenue,
           t.region_target
    FROM t LEFT JOIN a ON a.month = t.month AND a.region = t.region
)
SELECT month, region, actual_revenue, region_target,
       CASE WHEN region_target <> 0 THEN CAST(CAST(
           sign(actual_revenue) * sign(region_target)
           * ((2 * abs(CAST(actual_revenue * 100 AS HUGEINT)) * 1000
               + abs(CAST(region_target * 100 AS HUGEINT)))
              // (2 * abs(CAST(region_target * 100 AS HUGEINT))))
           AS DECIMAL(38,0)) / 10 AS DECIMAL(20,1)) END AS achievement_pct,
       CAST(actual_revenue - region_target AS DECIMAL(22,2)) AS variance
FROM j
