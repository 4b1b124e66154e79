-- needs: fact
WITH a AS (
    SELECT DISTINCT customer_id, strftime(date, '%Y-%m') AS month,
           year(date) * 12 + month(date) AS ord
    FROM fact WHERE customer_id IS NOT NULL
), m AS (
    SELECT month, ord, count(*) AS active_customers FROM a GROUP BY month, ord
), r AS (
    SELECT cur.month, count(*) AS retained
    FROM a cur JOIN a prev ON cur.customer_id = prev.customer_id AND prev.ord = cur.ord - 1
    GROUP BY cur.month
)
SELECT m.month, m.active_customers, coalesce(r.retained, 0) AS retained_customers,
       CASE WHEN b.active_customers > 0 THEN CAST(CAST(
           (2 * coalesce(r.retained, 0) * 1000 + b.active_customers) // (2 * b.active_customers)
           AS DECIMAL(38,0)) / 10 AS DECIMAL(20,1)) END AS retention_pct
FROM m LEFT JOIN r ON m.month = r.month
LEFT JOIN m b ON b.ord = m.ord - 1
