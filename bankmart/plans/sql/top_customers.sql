-- needs: fact, dim_customer
WITH g AS (
    SELECT f.customer_id, d.segment, d.region, d.tenure_band,
           count(*) AS total_transactions, CAST(sum(f.amount) AS DECIMAL(22,2)) AS total_value
    FROM fact f JOIN dim_customer d ON f.customer_id = d.customer_id
    GROUP BY f.customer_id, d.segment, d.region, d.tenure_band
)
SELECT customer_id, segment, region, tenure_band, total_transactions, total_value,
       CAST(CAST(sign(total_value) * ((2 * abs(CAST(total_value * 100 AS HUGEINT)) + total_transactions)
            // (2 * total_transactions)) AS DECIMAL(38,0)) / 100 AS DECIMAL(22,2)) AS avg_tx_value
FROM g
ORDER BY total_value DESC, customer_id ASC NULLS LAST, segment ASC NULLS LAST,
         region ASC NULLS LAST, tenure_band ASC NULLS LAST
LIMIT 10
