-- uses: group_metrics
SELECT group_value AS age_x_sex, training_run_id, n, accuracy,
  lag(training_run_id) OVER w AS previous_run_id, lag(accuracy) OVER w AS previous_accuracy,
  100.0 * (accuracy - lag(accuracy) OVER w) AS change_pp
FROM group_metrics WHERE attribute = 'age_x_sex'
WINDOW w AS (PARTITION BY group_value ORDER BY training_run_id)
