-- needs: fact
SELECT strftime(date, '%Y-%m') AS month,
       CAST(sum(CASE WHEN type = 'Deposit' THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS deposits,
       CAST(sum(CASE WHEN type = 'Withdrawal' THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS withdrawals,
       CAST(sum(CASE WHEN type = 'Deposit' THEN amount
                     WHEN type = 'Withdrawal' THEN -amount ELSE 0 END) AS DECIMAL(22,2)) AS net_flow,
       count(*) FILTER (WHERE type = 'Deposit') AS deposit_count,
       count(*) FILTER (WHERE type = 'Withdrawal') AS withdrawal_count
FROM fact
GROUP BY 1
ORDER BY 1
