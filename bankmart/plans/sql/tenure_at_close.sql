WITH gone AS (
    SELECT * FROM (SELECT *, row_number() OVER () AS stored_row FROM account_closures)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY stored_row DESC) = 1),
dates AS (SELECT product, CASE WHEN regexp_full_match(close_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(close_date, '%Y-%m-%d') AS DATE) END - CASE WHEN regexp_full_match(open_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(open_date, '%Y-%m-%d') AS DATE) END AS days FROM gone),
grouped AS (
    SELECT product, CASE WHEN days < 365 THEN 'New (<1yr)' WHEN days < 1095 THEN 'Growing (1-3yr)' ELSE 'Loyal (3yr+)' END
               AS tenure_band, count(*) AS n, sum(days) AS days
    FROM dates WHERE days >= 0 GROUP BY 1, 2)
SELECT product, tenure_band, n AS closed_accounts,
       CAST(floor((2000 * n + sum(n) OVER (PARTITION BY product)) / (2 * sum(n) OVER (PARTITION BY product))) / 10
            AS DECIMAL(20,1)) AS share_pct,
       CAST(floor((20 * days + n) / (2 * n)) / 10 AS DECIMAL(20,1)) AS avg_tenure_days
FROM grouped
