-- needs: fact
WITH rows AS (
    SELECT strftime(date, '%Y-%m') AS month, region,
           regexp_replace(segment, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS segment, channel, customer_id,
           CASE WHEN type IN ('Deposit','Loan Payment','Fee','Interest') THEN amount ELSE 0 END AS revenue
    FROM fact)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
                 CASE WHEN grouping(segment) = 0 THEN 'segment' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END)
           AS grouped_by,
       month, region, segment, channel, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue, count(*) AS transactions,
       count(DISTINCT customer_id) AS active_customers
FROM rows GROUP BY CUBE (month, region, segment, channel)
