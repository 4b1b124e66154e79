-- needs: acc_cur
WITH o AS (
    SELECT customer_id, count(*) AS accounts_held, count(DISTINCT product) AS products_held
    FROM acc_cur WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT accounts_held, products_held, count(*) AS customers FROM o GROUP BY 1, 2
