-- needs: fact
SELECT * FROM fact
