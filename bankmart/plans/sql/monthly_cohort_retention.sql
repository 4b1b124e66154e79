-- needs: fact
WITH a AS (
    SELECT DISTINCT customer_id, strftime(date, '%Y-%m') AS month,
           year(date) * 12 + month(date) AS ord
    FROM fact WHERE customer_id IS NOT NULL
), f AS (
    SELECT customer_id, min(month) AS cohort_month, min(ord) AS cohort_ord FROM a GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month
), g AS (
    SELECT f.cohort_month, CAST(a.ord - f.cohort_ord AS INTEGER) AS months_since,
           count(*) AS active_customers
    FROM a JOIN f USING (customer_id) GROUP BY 1, 2
)
SELECT g.cohort_month, g.months_since, s.cohort_size, g.active_customers,
       CAST(CAST((2 * g.active_customers * 1000 + s.cohort_size) // (2 * s.cohort_size)
            AS DECIMAL(38,0)) / 10 AS DECIMAL(20,1)) AS retention_pct
FROM g JOIN sizes s USING (cohort_month)
