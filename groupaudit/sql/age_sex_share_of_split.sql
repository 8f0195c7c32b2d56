-- uses: cases
WITH cnt AS (SELECT split, age_group, sex_clean, count(*) AS n FROM cases WHERE split IN ('train', 'test') GROUP BY ALL),
tot AS (SELECT split, sum(n) AS rows_ FROM cnt GROUP BY split),
ages AS (SELECT * FROM (VALUES ('<20', 1), ('20-29', 2), ('30-39', 3), ('40-49', 4), ('50-59', 5), ('60-69', 6), ('70-79', 7), ('80+', 8), ('missing', 9)) t(age_group, age_order)),
sexes AS (SELECT DISTINCT split, sex_clean FROM cnt),
seen AS (SELECT DISTINCT split, age_group FROM cnt)
SELECT s.split, a.age_group, CAST(a.age_order AS INTEGER) AS age_order, s.sex_clean,
  CASE WHEN seen.age_group IS NULL THEN NULL ELSE 100.0 * coalesce(c.n, 0) / t.rows_ END AS pct
FROM sexes s CROSS JOIN ages a JOIN tot t ON t.split = s.split
LEFT JOIN seen ON seen.split = s.split AND seen.age_group = a.age_group
LEFT JOIN cnt c ON c.split = s.split AND c.age_group = a.age_group AND c.sex_clean = s.sex_clean
