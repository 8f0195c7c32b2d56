-- uses: cases
SELECT column_name, dtype, missing_n, 100.0 * missing_n / rows AS missing_pct, unique_n FROM (
  SELECT 'image' AS column_name, 'string' AS dtype, count(*) FILTER (WHERE image IS NULL) AS missing_n, count(*) AS rows,
         count(DISTINCT image) + CASE WHEN count(*) FILTER (WHERE image IS NULL) > 0 THEN 1 ELSE 0 END AS unique_n FROM cases
  UNION ALL SELECT 'age_approx', 'string', count(*) FILTER (WHERE age_approx IS NULL), count(*),
         count(DISTINCT age_approx) + CASE WHEN count(*) FILTER (WHERE age_approx IS NULL) > 0 THEN 1 ELSE 0 END FROM cases
  UNION ALL SELECT 'age', 'double', count(*) FILTER (WHERE age IS NULL), count(*),
         count(DISTINCT age) + CASE WHEN count(*) FILTER (WHERE age IS NULL) > 0 THEN 1 ELSE 0 END FROM cases
  UNION ALL SELECT 'age_group', 'string', count(*) FILTER (WHERE age_group IS NULL), count(*),
         count(DISTINCT age_group) + CASE WHEN count(*) FILTER (WHERE age_group IS NULL) > 0 THEN 1 ELSE 0 END FROM cases
  UNION ALL SELECT 'sex', 'string', count(*) FILTER (WHERE sex IS NULL), count(*),
         count(DISTINCT sex) + CASE WHEN count(*) FILTER (WHERE sex IS NULL) > 0 THEN 1 ELSE 0 END FROM cases
  UNION ALL SELECT 'sex_clean', 'string', count(*) FILTER (WHERE sex_clean IS NULL), count(*),
         count(DISTINCT sex_clean) + CASE WHEN count(*) FILTER (WHERE sex_clean IS NULL) > 0 THEN 1 ELSE 0 END FROM cases
  UNION ALL SELECT 'diagnosis', 'string', count(*) FILTER (WHERE diagnosis IS NULL), count(*),
         count(DISTINCT diagnosis) + CASE WHEN count(*) FILTER (WHERE diagnosis IS NULL) > 0 THEN 1 ELSE 0 END FROM cases
)
