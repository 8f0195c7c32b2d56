-- uses: shift
SELECT * FROM shift
