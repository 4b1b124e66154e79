-- needs: fact, cust_cur
WITH totals AS (
    SELECT c.region, f.customer_id, CAST(sum(f.amount) AS DECIMAL(22,2)) AS total_value,
           count(*) AS transactions
    FROM fact f JOIN cust_cur c ON f.customer_id = c.customer_id
    GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY region
                                      ORDER BY total_value DESC, customer_id) AS INTEGER) AS rank
    FROM totals
)
SELECT region, rank, customer_id, total_value, transactions FROM ranked WHERE rank <= 10
