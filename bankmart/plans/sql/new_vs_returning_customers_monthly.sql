-- needs: fact
WITH a AS (
    SELECT DISTINCT customer_id, strftime(date, '%Y-%m') AS month
    FROM fact WHERE customer_id IS NOT NULL
), f AS (
    SELECT customer_id, min(month) AS first_month FROM a GROUP BY customer_id
)
SELECT a.month,
       count(*) FILTER (WHERE a.month = f.first_month) AS new_customers,
       count(*) FILTER (WHERE a.month <> f.first_month) AS returning_customers
FROM a JOIN f USING (customer_id)
GROUP BY a.month
