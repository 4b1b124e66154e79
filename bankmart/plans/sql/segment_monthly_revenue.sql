-- needs: fact
SELECT strftime(date, '%Y-%m') AS month,
       regexp_replace(segment, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS segment,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS transactions
FROM fact WHERE type IN ('Deposit','Loan Payment','Fee','Interest')
GROUP BY 1, 2
