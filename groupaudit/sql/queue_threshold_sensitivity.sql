-- uses: cases
WITH t AS (SELECT * FROM cases WHERE split = 'train'),
g AS (SELECT age_x_sex, count(*) AS n FROM t GROUP BY age_x_sex),
tot AS (SELECT count(*) AS n, count(DISTINCT age_x_sex) AS k FROM t),
c AS (SELECT age_x_sex, diagnosis, count(*) AS n FROM t GROUP BY ALL),
grid AS (
  SELECT rep, rare FROM (VALUES (0.5), (0.6), (0.7), (0.8), (0.9), (1.0)) r(rep), (VALUES (5), (10), (25), (50)) q(rare)
),
rows_ AS (
  SELECT t.sex_clean, t.age_group, (g.n / tot.n) / (1.0 / tot.k) AS ratio,
    CASE WHEN t.diagnosis IS NULL THEN NULL ELSE c.n END AS cell_n
  FROM t JOIN g USING (age_x_sex) CROSS JOIN tot
  LEFT JOIN c ON c.age_x_sex = t.age_x_sex AND c.diagnosis IS NOT DISTINCT FROM t.diagnosis
),
flagged AS (
  SELECT CAST(grid.rep AS DOUBLE) AS representation_threshold, CAST(grid.rare AS INTEGER) AS rare_combo_threshold,
    CASE WHEN sex_clean = 'missing' OR age_group = 'missing' THEN 'missing'
         WHEN ratio < CAST(grid.rep AS DOUBLE) THEN 'under'
         WHEN cell_n < grid.rare THEN 'rare' END AS reason
  FROM rows_ CROSS JOIN grid
)
SELECT representation_threshold, rare_combo_threshold, count(reason) AS queue_rows,
  count(*) FILTER (WHERE reason = 'missing') AS missing_rows, count(*) FILTER (WHERE reason = 'under') AS underrepresented_rows,
  count(*) FILTER (WHERE reason = 'rare') AS rare_rows
FROM flagged GROUP BY ALL
