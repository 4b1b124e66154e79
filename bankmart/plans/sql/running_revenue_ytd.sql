-- needs: monthly
SELECT month, total_revenue,
       CAST(sum(total_revenue) OVER (PARTITION BY substr(month, 1, 4) ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS ytd_revenue
FROM monthly
