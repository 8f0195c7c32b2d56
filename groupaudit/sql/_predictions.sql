-- uses: cases
-- Distinct prediction rows with the case's training-split groups (smallest age_x_sex if they disagree).
SELECT p.training_run_id, p.image, p.final_diagnosis, p.predicted_diagnosis, p.confidence,
  coalesce(g.age_group, 'missing') AS age_group, coalesce(g.sex_clean, 'missing') AS sex_clean,
  coalesce(g.age_x_sex, 'missing | missing') AS age_x_sex, p.predicted_diagnosis = p.final_diagnosis AS correct
FROM (SELECT DISTINCT * FROM model_predictions) p
LEFT JOIN (SELECT image, arg_min(age_group, age_x_sex) AS age_group, arg_min(sex_clean, age_x_sex) AS sex_clean,
                  min(age_x_sex) AS age_x_sex
           FROM cases WHERE split = 'train' GROUP BY image) g USING (image)
