-- needs: acc_cur, cust_cur, targets
WITH o AS (
    SELECT a.account_id, strftime(CAST(try_strptime(a.open_date, '%Y-%m-%d') AS DATE), '%Y-%m') AS month,
           c.branch
    FROM acc_cur a JOIN cust_cur c ON a.customer_id = c.customer_id
    WHERE regexp_full_match(a.open_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      AND try_strptime(a.open_date, '%Y-%m-%d') IS NOT NULL
), n AS (
    SELECT month, branch, count(DISTINCT account_id) AS opened FROM o GROUP BY 1, 2
), j AS (
    SELECT t.month, t.branch, coalesce(n.opened, 0) AS new_accounts, t.new_accounts_target
    FROM targets t LEFT JOIN n ON n.month = t.month AND n.branch = t.branch
)
SELECT month, branch, new_accounts, new_accounts_target,
       CASE WHEN new_accounts_target <> 0 THEN CAST(CAST(
           sign(new_accounts_target)
           * ((2 * new_accounts * 1000 + abs(new_accounts_target)) // (2 * abs(new_accounts_target)))
           AS DECIMAL(38,0)) / 10 AS DECIMAL(20,1)) END AS achievement_pct
FROM j
