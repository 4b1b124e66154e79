-- needs: fact
SELECT CAST(isodow(date) AS INTEGER) AS day_of_week, dayname(date) AS day_name,
       CASE WHEN isodow(date) >= 6 THEN 'Yes' ELSE 'No' END AS is_weekend,
       count(*) AS transactions,
       CAST(sum(CASE WHEN type IN ('Deposit','Loan Payment','Fee','Interest') THEN amount ELSE 0 END)
            AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT date) AS active_dates
FROM fact GROUP BY 1, 2, 3
