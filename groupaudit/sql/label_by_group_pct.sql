-- uses: cases
WITH rows_ AS (SELECT * FROM cases WHERE split = 'train' AND diagnosis IS NOT NULL),
long AS (
  SELECT 'sex_clean' AS attribute, diagnosis, sex_clean AS group_value FROM rows_
  UNION ALL SELECT 'age_group', diagnosis, age_group FROM rows_
),
grid AS (
  SELECT d.attribute, d.diagnosis, g.group_value
  FROM (SELECT DISTINCT attribute, diagnosis FROM long) d JOIN (SELECT DISTINCT attribute, group_value FROM long) g USING (attribute)
),
cnt AS (SELECT attribute, diagnosis, group_value, count(*) AS n FROM long GROUP BY ALL)
SELECT g.attribute, g.diagnosis, g.group_value, coalesce(c.n, 0) AS n,
  100.0 * coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.attribute, g.diagnosis) AS pct
FROM grid g LEFT JOIN cnt c USING (attribute, diagnosis, group_value)
