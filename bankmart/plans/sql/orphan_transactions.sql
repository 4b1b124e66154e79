-- needs: fact
SELECT * FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = f.account_id)
