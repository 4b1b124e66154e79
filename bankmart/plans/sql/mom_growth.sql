-- needs: monthly
WITH m AS (
    SELECT month, total_revenue,
           lag(total_revenue) OVER (ORDER BY month) AS prev_month_revenue
    FROM monthly
)
SELECT month, total_revenue, prev_month_revenue,
       CASE WHEN prev_month_revenue <> 0 THEN CAST(CAST(
           sign(total_revenue - prev_month_revenue) * sign(prev_month_revenue)
           * ((2 * abs(CAST((total_revenue - prev_month_revenue) * 100 AS HUGEINT)) * 10000
               + abs(CAST(prev_month_revenue * 100 AS HUGEINT)))
              // (2 * abs(CAST(prev_month_revenue * 100 AS HUGEINT))))
           AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) END AS mom_growth_pct
FROM m
ORDER BY month
