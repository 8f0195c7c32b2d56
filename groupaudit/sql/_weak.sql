-- uses: predictions
-- Per run and age x sex group: metrics, the run's accuracy and the weak flag.
SELECT g.*, r.global_accuracy,
  (g.n >= 12 AND (g.accuracy <= greatest(0.0, r.global_accuracy - 0.12) OR coalesce(g.mean_confidence < 0.42, false))) AS weak
FROM (SELECT training_run_id, age_x_sex, count(*) AS n, sum(CASE WHEN correct THEN 1 ELSE 0 END) / count(*) AS accuracy,
             avg(confidence) AS mean_confidence FROM predictions GROUP BY ALL) g
JOIN (SELECT training_run_id, sum(CASE WHEN correct THEN 1 ELSE 0 END) / count(*) AS global_accuracy
      FROM predictions GROUP BY ALL) r USING (training_run_id)
