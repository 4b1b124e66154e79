-- needs: acc_cur
WITH held AS (
    SELECT DISTINCT customer_id, product FROM acc_cur WHERE customer_id IS NOT NULL AND product IS NOT NULL)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS customers
FROM held a JOIN held b ON a.customer_id = b.customer_id AND a.product < b.product
GROUP BY 1, 2
