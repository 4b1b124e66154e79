SELECT d AS date,
       CAST(year(d) AS INTEGER) AS year,
       'Q' || quarter(d) AS quarter,
       CAST(month(d) AS INTEGER) AS month,
       monthname(d) AS month_name,
       CAST(weekofyear(d) AS INTEGER) AS week,
       CAST(isodow(d) AS INTEGER) AS day_of_week,
       dayname(d) AS day_name,
       CASE WHEN isodow(d) >= 6 THEN 'Yes' ELSE 'No' END AS is_weekend
FROM (SELECT DISTINCT CAST(strptime(date, '%Y-%m-%d') AS DATE) AS d FROM bank_transactions)
ORDER BY d
