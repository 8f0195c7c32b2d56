-- uses: reviewed_training
SELECT image, final_diagnosis, age_group, sex_clean, age_x_sex, training_gate, group_weight, diagnosis_weight,
  CASE WHEN training_gate = 'hold_out' THEN 0.0
       ELSE group_weight * diagnosis_weight / avg(group_weight * diagnosis_weight) OVER () END AS sample_weight
FROM (
  SELECT *, 1.0 / count(*) OVER (PARTITION BY age_x_sex) AS group_weight,
    CASE WHEN final_diagnosis IS NULL THEN NULL ELSE 1.0 / count(*) OVER (PARTITION BY final_diagnosis) END AS diagnosis_weight
  FROM reviewed_training
)
