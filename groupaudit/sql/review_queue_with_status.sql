-- uses: status
SELECT * FROM status
