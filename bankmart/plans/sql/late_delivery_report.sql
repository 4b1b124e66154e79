WITH stored AS (
    SELECT row_number() OVER () AS stored_row, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date FROM bank_transactions),
reached AS (
    SELECT date, max(date) OVER (ORDER BY stored_row ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM stored),
rows AS (SELECT date, latest, CASE WHEN latest > date THEN latest - date END AS days FROM reached)
SELECT strftime(date, '%Y-%m') AS month, count(*) AS delivered_rows, count(days) AS late_rows,
       count(*) FILTER (days IS NOT NULL AND date_trunc('month', latest) > date) AS late_after_month_end,
       CAST(floor((200 * sum(days) + count(days)) / nullif(2 * count(days), 0)) / 100 AS DECIMAL(20,2)) AS avg_days_late,
       CAST(max(days) AS INTEGER) AS max_days_late
FROM rows GROUP BY 1
