-- uses: demographics
SELECT image, split, age_group, sex_clean,
  [CASE WHEN age_group = '<20' THEN 1.0 ELSE 0.0 END, CASE WHEN age_group = '20-29' THEN 1.0 ELSE 0.0 END,
   CASE WHEN age_group = '30-39' THEN 1.0 ELSE 0.0 END, CASE WHEN age_group = '40-49' THEN 1.0 ELSE 0.0 END,
   CASE WHEN age_group = '50-59' THEN 1.0 ELSE 0.0 END, CASE WHEN age_group = '60-69' THEN 1.0 ELSE 0.0 END,
   CASE WHEN age_group = '70-79' THEN 1.0 ELSE 0.0 END, CASE WHEN age_group = '80+' THEN 1.0 ELSE 0.0 END,
   CASE WHEN age_group = 'missing' THEN 1.0 ELSE 0.0 END,
   CASE WHEN sex_clean = 'female' THEN 1.0 ELSE 0.0 END, CASE WHEN sex_clean = 'male' THEN 1.0 ELSE 0.0 END,
   CASE WHEN sex_clean = 'missing' THEN 1.0 ELSE 0.0 END] AS onehot
FROM demographics
