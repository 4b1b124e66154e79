-- needs: fact, dim_customer
WITH g AS (
    SELECT d.segment, d.tenure_band, count(DISTINCT f.customer_id) AS customer_count,
           count(f.transaction_id) AS total_transactions,
           CAST(sum(f.amount) AS DECIMAL(22,2)) AS total_value
    FROM fact f JOIN dim_customer d ON f.customer_id = d.customer_id
    GROUP BY d.segment, d.tenure_band
)
SELECT segment, tenure_band, customer_count, total_transactions, total_value,
       CAST(CAST(sign(total_value) * ((2 * abs(CAST(total_value * 100 AS HUGEINT)) + total_transactions)
            // (2 * total_transactions)) AS DECIMAL(38,0)) / 100 AS DECIMAL(22,2))
           AS avg_transaction_value
FROM g
ORDER BY total_value DESC, segment ASC NULLS LAST, tenure_band ASC NULLS LAST
