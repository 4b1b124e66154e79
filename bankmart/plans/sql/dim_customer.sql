-- needs: dim_customer
SELECT * FROM dim_customer
