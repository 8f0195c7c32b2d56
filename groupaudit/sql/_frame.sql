-- uses: weights
-- Distinct trainable cases; images whose rows disagree are dropped.
SELECT * FROM (
  SELECT DISTINCT image, final_diagnosis, age_group, sex_clean, age_x_sex, sample_weight FROM weights
  WHERE training_gate = 'train' AND final_diagnosis IN ('MEL', 'NV', 'BCC', 'AK', 'BKL', 'DF', 'VASC', 'SCC')
) QUALIFY count(*) OVER (PARTITION BY image) = 1
