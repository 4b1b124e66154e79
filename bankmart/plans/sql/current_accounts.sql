-- needs: acc_cur
SELECT * FROM acc_cur
