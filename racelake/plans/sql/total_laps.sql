-- uses: lengths
SELECT * FROM lengths
