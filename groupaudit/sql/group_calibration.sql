-- uses: predictions
WITH b AS (
  SELECT training_run_id, age_x_sex, least(greatest(floor(confidence * 10), 0), 9) AS bin, count(*) AS n,
    sum(CASE WHEN correct THEN 1 ELSE 0 END) / count(*) AS acc, avg(confidence) AS conf
  FROM predictions WHERE confidence IS NOT NULL GROUP BY ALL
),
e AS (SELECT training_run_id, age_x_sex, sum(n * abs(acc - conf)) / sum(n) AS expected_calibration_error FROM b GROUP BY ALL),
o AS (
  SELECT training_run_id, age_x_sex, count(*) AS n, sum(CASE WHEN correct THEN 1 ELSE 0 END) / count(*) AS accuracy,
    avg(confidence) AS mean_confidence
  FROM predictions GROUP BY ALL
)
SELECT o.training_run_id, o.age_x_sex, o.n, o.accuracy, o.mean_confidence, o.mean_confidence - o.accuracy AS calibration_gap,
  e.expected_calibration_error
FROM o LEFT JOIN e USING (training_run_id, age_x_sex)
