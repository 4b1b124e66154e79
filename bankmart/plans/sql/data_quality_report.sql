-- needs: fact, dim_account
SELECT 'Null customer_id in transactions' AS check_name,
       (SELECT count(*) FROM fact WHERE customer_id IS NULL) AS issues
UNION ALL
SELECT 'Orphaned account_id',
       (SELECT count(*) FROM fact f
        WHERE NOT EXISTS (SELECT 1 FROM dim_account d WHERE d.account_id = f.account_id))
UNION ALL
SELECT 'Negative amounts', (SELECT count(*) FROM fact WHERE amount < 0)
UNION ALL
SELECT 'Duplicate transaction_ids',
       (SELECT count(*) - count(DISTINCT transaction_id) FROM fact)
