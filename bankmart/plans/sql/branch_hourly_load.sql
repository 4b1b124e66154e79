WITH rows AS (
    SELECT s.branch, CASE WHEN regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN CAST(split_part(time, ':', 1) AS INTEGER) END AS hour, CAST(strptime(t.date, '%Y-%m-%d') AS DATE) AS date
    FROM bank_transactions t JOIN transaction_times s ON t.transaction_id = s.transaction_id
    WHERE t.status IS DISTINCT FROM 'Failed' AND s.branch IS NOT NULL),
timed AS (SELECT *, isodow(date) AS day_of_week FROM rows WHERE hour IS NOT NULL),
days AS (SELECT branch, day_of_week, count(DISTINCT date) AS open_dates FROM timed GROUP BY ALL),
hours AS (SELECT branch, day_of_week, hour, count(*) AS n FROM timed GROUP BY ALL)
SELECT branch, CAST(day_of_week AS INTEGER) AS day_of_week, hour, n AS transactions, open_dates,
       CAST(floor((200 * n + open_dates) / (2 * open_dates)) / 100 AS DECIMAL(20,2)) AS avg_per_day
FROM hours JOIN days USING (branch, day_of_week)
