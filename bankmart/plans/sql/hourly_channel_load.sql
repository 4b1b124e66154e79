WITH rows AS (
    SELECT t.channel, CASE WHEN regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN CAST(split_part(time, ':', 1) AS INTEGER) END AS hour, CAST(strptime(t.date, '%Y-%m-%d') AS DATE) AS date
    FROM bank_transactions t LEFT JOIN transaction_times s ON t.transaction_id = s.transaction_id
    WHERE t.status IS DISTINCT FROM 'Failed'),
daily AS (SELECT channel, hour, date, count(*) AS n FROM rows GROUP BY ALL),
hourly AS (SELECT channel, hour, sum(n) AS n, max(n) AS peak FROM daily GROUP BY ALL)
SELECT channel, hour, CAST(n AS BIGINT) AS transactions,
       CAST(floor((2000 * n + sum(n) OVER (PARTITION BY channel)) / (2 * sum(n) OVER (PARTITION BY channel))) / 10
            AS DECIMAL(20,1)) AS share_pct,
       peak AS peak_transactions
FROM hourly
