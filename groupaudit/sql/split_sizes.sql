-- uses: cases
SELECT split, count(*) AS rows FROM cases GROUP BY split
UNION ALL SELECT 'all', count(*) FROM cases
