-- uses: representation
SELECT * FROM representation
