-- needs: fact, monthly
WITH months AS (
    SELECT month, total_revenue, lag(total_revenue) OVER (ORDER BY month) AS prev_month_revenue,
           lag(month) OVER (ORDER BY month) AS prev_month FROM monthly),
paid AS (
    SELECT strftime(date, '%Y-%m') AS month, coalesce(customer_id, '') AS customer, sum(coalesce(amount, 0)) AS revenue
    FROM fact WHERE type IN ('Deposit','Loan Payment','Fee','Interest') GROUP BY 1, 2),
pairs AS (
    SELECT m.month, p.customer, p.revenue AS now, NULL AS before FROM months m JOIN paid p ON p.month = m.month
    UNION ALL
    SELECT m.month, p.customer, NULL, p.revenue FROM months m JOIN paid p ON p.month = m.prev_month),
changes AS (SELECT month, customer, sum(now) AS now, sum(before) AS before FROM pairs GROUP BY 1, 2),
sums AS (
    SELECT month, sum(CASE WHEN before IS NULL THEN now ELSE 0 END) AS gained,
           sum(CASE WHEN now IS NULL THEN -before ELSE 0 END) AS lost,
           sum(CASE WHEN now > before THEN now - before ELSE 0 END) AS up,
           sum(CASE WHEN now < before THEN now - before ELSE 0 END) AS down
    FROM changes GROUP BY 1)
SELECT month, total_revenue, prev_month_revenue,
       CASE WHEN prev_month IS NOT NULL THEN CAST(coalesce(gained, 0) AS DECIMAL(22,2)) END AS from_gained,
       CASE WHEN prev_month IS NOT NULL THEN CAST(coalesce(lost, 0) AS DECIMAL(22,2)) END AS from_lost,
       CASE WHEN prev_month IS NOT NULL THEN CAST(coalesce(up, 0) AS DECIMAL(22,2)) END AS from_increases,
       CASE WHEN prev_month IS NOT NULL THEN CAST(coalesce(down, 0) AS DECIMAL(22,2)) END AS from_decreases
FROM months LEFT JOIN sums USING (month)
