-- uses: weak
-- Wrong predictions in a weak group or with low confidence, per run.
SELECT p.training_run_id, p.image, p.final_diagnosis AS diagnosis, p.predicted_diagnosis, p.age_group, p.sex_clean,
  p.age_x_sex, p.confidence,
  CASE WHEN w.weak THEN 'post-training weak age x sex group' ELSE 'post-training low confidence error' END AS rereview_reason
FROM predictions p JOIN weak w USING (training_run_id, age_x_sex)
WHERE NOT p.correct AND (w.weak OR coalesce(p.confidence < 0.38, false))
