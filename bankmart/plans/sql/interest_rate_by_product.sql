-- needs: acc_cur
SELECT product, count(*) AS accounts,
       min(CAST(interest_rate AS DOUBLE)) AS min_rate,
       max(CAST(interest_rate AS DOUBLE)) AS max_rate,
       avg(CAST(interest_rate AS DOUBLE)) AS avg_rate
FROM acc_cur GROUP BY product
