-- needs: acc_cur
WITH gone AS (
    SELECT * FROM (SELECT *, row_number() OVER () AS stored_row FROM account_closures)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY stored_row DESC) = 1),
texts AS (
    SELECT CASE WHEN a.account_id IS NOT NULL THEN a.open_date ELSE g.open_date END AS open_date, g.close_date,
           g.account_id IS NOT NULL AS recorded, a.status
    FROM acc_cur a FULL JOIN gone g ON a.account_id = g.account_id),
dates AS (
    SELECT CASE WHEN regexp_full_match(open_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(open_date, '%Y-%m-%d') AS DATE) END AS opened, CASE WHEN regexp_full_match(close_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(close_date, '%Y-%m-%d') AS DATE) END AS closed, recorded, status FROM texts),
kept AS (
    SELECT opened, closed FROM dates
    WHERE opened IS NOT NULL AND CASE WHEN recorded THEN closed >= opened ELSE status IS DISTINCT FROM 'Closed' END),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(closed)), date_trunc('month', max(closed)),
                                       INTERVAL 1 MONTH)) AS DATE) AS month
    FROM kept),
counted AS (
    SELECT month, count(*) FILTER (opened < month AND (closed IS NULL OR closed >= month)) AS open_at_start,
           count(*) FILTER (date_trunc('month', opened) = month) AS opened,
           count(*) FILTER (date_trunc('month', closed) = month) AS closed
    FROM months, kept GROUP BY month)
SELECT strftime(month, '%Y-%m') AS month, open_at_start, opened, closed,
       CAST(round(CAST(closed AS DECIMAL(38,2)) * 100 / nullif(open_at_start, 0), 2) AS DECIMAL(20,2)) AS churn_pct
FROM counted
