-- uses: decisions
SELECT * FROM decisions
