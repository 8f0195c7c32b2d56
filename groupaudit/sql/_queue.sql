-- uses: cases
-- Flagged training rows with reason and priority score.
SELECT *, 1.0 / age_x_sex_ratio_to_uniform
          + CASE WHEN diagnosis_age_x_sex_n IS NULL THEN NULL ELSE 25.0 / greatest(diagnosis_age_x_sex_n, 1) END
          + CASE WHEN review_reason = 'missing age or sex metadata' THEN 3.0 ELSE 0.0 END AS priority_score
FROM (
  SELECT *, CASE WHEN sex_clean = 'missing' OR age_group = 'missing' THEN 'missing age or sex metadata'
                 WHEN age_x_sex_ratio_to_uniform < CAST(0.8 AS DOUBLE) THEN 'underrepresented age x sex group'
                 WHEN diagnosis_age_x_sex_n < 25 THEN 'rare diagnosis within age x sex group' END AS review_reason
  FROM (
    SELECT t.image, t.diagnosis, t.age, t.age_group, t.sex_clean, t.age_x_sex,
      g.n AS age_x_sex_n, g.n / tot.n AS age_x_sex_share,
      (g.n / tot.n) / (1.0 / tot.k) AS age_x_sex_ratio_to_uniform,
      CASE WHEN t.diagnosis IS NULL THEN NULL ELSE c.n END AS diagnosis_age_x_sex_n
    FROM (SELECT * FROM cases WHERE split = 'train') t
    JOIN (SELECT age_x_sex, count(*) AS n FROM cases WHERE split = 'train' GROUP BY age_x_sex) g USING (age_x_sex)
    LEFT JOIN (SELECT age_x_sex, diagnosis, count(*) AS n FROM cases WHERE split = 'train' GROUP BY ALL) c
      ON c.age_x_sex = t.age_x_sex AND c.diagnosis IS NOT DISTINCT FROM t.diagnosis
    CROSS JOIN (SELECT count(*) AS n, count(DISTINCT age_x_sex) AS k FROM cases WHERE split = 'train') tot
  )
)
WHERE review_reason IS NOT NULL
