-- uses: group_metrics
SELECT training_run_id, count(*) AS judged_groups,
  arg_min(group_value, (-accuracy, group_value)) AS best_group, max(accuracy) AS best_accuracy,
  arg_min(group_value, (accuracy, group_value)) AS worst_group, min(accuracy) AS worst_accuracy,
  100.0 * (max(accuracy) - min(accuracy)) AS accuracy_gap_pp
FROM group_metrics WHERE attribute = 'age_x_sex' AND n >= 12 GROUP BY training_run_id
