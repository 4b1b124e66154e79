-- needs: monthly
SELECT m.month,
       CAST(sum(p.total_revenue) AS DECIMAL(22,2)) AS rolling_revenue,
       CAST(count(*) AS INTEGER) AS months_present
FROM monthly m JOIN monthly p
  ON CAST(substr(p.month, 1, 4) AS INTEGER) * 12 + CAST(substr(p.month, 6, 2) AS INTEGER)
     BETWEEN CAST(substr(m.month, 1, 4) AS INTEGER) * 12 + CAST(substr(m.month, 6, 2) AS INTEGER) - 2
         AND CAST(substr(m.month, 1, 4) AS INTEGER) * 12 + CAST(substr(m.month, 6, 2) AS INTEGER)
GROUP BY m.month
