-- needs: monthly
SELECT * FROM monthly ORDER BY month
