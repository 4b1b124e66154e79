-- needs: fact, targets
WITH j AS (
    SELECT t.month, t.branch,
           CAST(coalesce((SELECT sum(f.amount) FROM fact f
                 WHERE f.type IN ('Deposit','Loan Payment','Fee','Interest')
                   AND f.branch = t.branch
                   AND year(f.date) = CAST(substr(t.month, 1, 4) AS INTEGER)
                   AND strftime(f.date, '%Y-%m') <= t.month), 0) AS DECIMAL(22,2)) AS ytd_revenue,
           CAST((SELECT sum(t2.revenue_target) FROM targets t2
                 WHERE t2.branch = t.branch AND substr(t2.month, 1, 4) = substr(t.month, 1, 4)
                   AND t2.month <= t.month) AS DECIMAL(22,2)) AS ytd_target
    FROM targets t
)
SELECT month, branch, ytd_revenue, ytd_target,
       CASE WHEN ytd_target <> 0 THEN CAST(CAST(
           sign(ytd_revenue) * sign(ytd_target)
           * ((2 * abs(CAST(ytd_revenue * 100 AS HUGEINT)) * 1000
               + abs(CAST(ytd_target * 100 AS HUGEINT)))
              // (2 * abs(CAST(ytd_target * 100 AS HUGEINT))))
           AS DECIMAL(38,0)) / 10 AS DECIMAL(20,1)) END AS ytd_achievement_pct
FROM j
