-- uses: cases
WITH cnt AS (SELECT age_group, split, sex_clean, count(*) AS n FROM cases GROUP BY ALL)
SELECT a.age_group, p.split, p.sex_clean, coalesce(c.n, 0) AS n
FROM (SELECT DISTINCT age_group FROM cnt) a CROSS JOIN (SELECT DISTINCT split, sex_clean FROM cnt) p
LEFT JOIN cnt c ON c.age_group = a.age_group AND c.split = p.split AND c.sex_clean = p.sex_clean
