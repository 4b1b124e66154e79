-- needs: fact, cust_cur
SELECT c.customer_id,
       regexp_replace(c.segment, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS segment,
       c.branch, CAST(strptime(c.join_date, '%Y-%m-%d') AS DATE) AS join_date
FROM cust_cur c
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.customer_id = c.customer_id)
