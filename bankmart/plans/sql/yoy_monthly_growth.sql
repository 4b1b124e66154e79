-- needs: monthly
WITH j AS (
    SELECT m.month, m.total_revenue, p.total_revenue AS last_year_revenue
    FROM monthly m LEFT JOIN monthly p
      ON p.month = strftime(CAST(strptime(m.month || '-01', '%Y-%m-%d') AS DATE) - INTERVAL 12 MONTH, '%Y-%m')
)
SELECT month, total_revenue, last_year_revenue,
       CASE WHEN last_year_revenue <> 0 THEN CAST(CAST(
           sign(total_revenue - last_year_revenue) * sign(last_year_revenue)
           * ((2 * abs(CAST((total_revenue - last_year_revenue) * 100 AS HUGEINT)) * 10000
               + abs(CAST(last_year_revenue * 100 AS HUGEINT)))
              // (2 * abs(CAST(last_year_revenue * 100 AS HUGEINT))))
           AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) END AS yoy_growth_pct
FROM j
