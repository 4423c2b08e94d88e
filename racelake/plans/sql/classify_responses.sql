-- uses: outcomes
SELECT * FROM outcomes
