-- uses: demographics
SELECT * FROM demographics
