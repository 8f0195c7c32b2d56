WITH p AS (SELECT DISTINCT * FROM model_predictions),
lab AS (
  SELECT training_run_id, label, sum(t) AS true_n, sum(c) AS correct_n FROM (
    SELECT training_run_id, final_diagnosis AS label, 1 AS t, CASE WHEN predicted_diagnosis = final_diagnosis THEN 1 ELSE 0 END AS c FROM p
    UNION ALL SELECT training_run_id, predicted_diagnosis, 0, 0 FROM p
  ) GROUP BY ALL
)
SELECT training_run_id, CAST(sum(true_n) AS BIGINT) AS rows, sum(correct_n) / sum(true_n) AS accuracy,
  avg(CASE WHEN true_n > 0 THEN correct_n / true_n END) AS balanced_accuracy,
  coalesce(sum(CASE WHEN true_n > 0 THEN correct_n / true_n END), 0) / count(*) AS macro_recall
FROM lab GROUP BY training_run_id
