-- needs: fact
SELECT strftime(f.date, '%Y-%m') AS month, f.branch, count(*) AS fact_rows,
       CAST(sum(CASE WHEN f.type IN ('Deposit','Loan Payment','Fee','Interest') THEN f.amount ELSE 0 END)
            AS DECIMAL(22,2)) AS revenue
FROM fact f
WHERE f.branch IS NOT NULL AND f.branch <> 'Unknown'
  AND NOT EXISTS (SELECT 1 FROM branch_targets t
                  WHERE t.month = strftime(f.date, '%Y-%m') AND t.branch = f.branch)
GROUP BY 1, 2
