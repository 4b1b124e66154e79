-- needs: cust_cur
SELECT * FROM cust_cur
