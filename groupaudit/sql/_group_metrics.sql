-- uses: predictions
SELECT training_run_id, attribute, group_value, count(*) AS n,
  sum(CASE WHEN correct THEN 1 ELSE 0 END) / count(*) AS accuracy, avg(confidence) AS mean_confidence
FROM (
  SELECT training_run_id, 'age_x_sex' AS attribute, age_x_sex AS group_value, correct, confidence FROM predictions
  UNION ALL SELECT training_run_id, 'sex_clean', sex_clean, correct, confidence FROM predictions
  UNION ALL SELECT training_run_id, 'age_group', age_group, correct, confidence FROM predictions
) GROUP BY ALL
