-- needs: fact
WITH per_customer AS (
    SELECT customer_id, sum(CASE WHEN type IN ('Deposit','Loan Payment','Fee','Interest') THEN amount ELSE 0 END) AS revenue
    FROM fact WHERE customer_id IS NOT NULL GROUP BY 1),
placed AS (
    SELECT revenue, ntile(10) OVER (ORDER BY revenue DESC, customer_id) AS decile FROM per_customer),
grouped AS (
    SELECT decile, count(*) AS customers, sum(revenue) AS revenue, min(revenue) AS lo, max(revenue) AS hi
    FROM placed GROUP BY 1)
SELECT CAST(decile AS INTEGER) AS decile, customers, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(lo AS DECIMAL(22,2)) AS min_revenue, CAST(hi AS DECIMAL(22,2)) AS max_revenue,
       CAST(round(CAST(revenue AS DECIMAL(38,2)) * 100 / nullif(sum(revenue) OVER (), 0), 1) AS DECIMAL(20,1))
           AS revenue_share_pct
FROM grouped
