-- uses: weights
SELECT * FROM weights
