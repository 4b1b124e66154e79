-- needs: dim_account
SELECT * FROM dim_account
