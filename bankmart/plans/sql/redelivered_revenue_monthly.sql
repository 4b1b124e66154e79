WITH copies AS (
    SELECT *, count(*) AS n FROM bank_transactions WHERE status IS DISTINCT FROM 'Failed' GROUP BY ALL),
typed AS (
    SELECT strftime(strptime(date, '%Y-%m-%d'), '%Y-%m') AS month, n,
           CASE WHEN type IN ('Deposit','Loan Payment','Fee','Interest') THEN CAST(round(CAST(amount AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) ELSE 0 END AS amount
    FROM copies),
sums AS (
    SELECT month, CAST(sum(n - 1) AS BIGINT) AS surplus_rows, CAST(sum(amount * n) AS DECIMAL(22,2)) AS reported_revenue,
           CAST(sum(amount * (n - 1)) AS DECIMAL(22,2)) AS surplus_revenue
    FROM typed GROUP BY month)
SELECT *, CAST(reported_revenue - surplus_revenue AS DECIMAL(22,2)) AS net_revenue,
       CAST(round(CAST(surplus_revenue AS DECIMAL(38,2)) * 100 / nullif(reported_revenue - surplus_revenue, 0), 2)
            AS DECIMAL(20,2)) AS overstated_pct
FROM sums
