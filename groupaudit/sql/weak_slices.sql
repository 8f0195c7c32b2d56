-- uses: demographics
WITH site AS (
  SELECT image, split, row_number() OVER () AS rn,
    lower(regexp_replace(anatom_site, '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS s, age_approx, sex
  FROM lesion_metadata WHERE split = 'train'
),
attributes AS (
  SELECT d.image, d.age_group, d.sex_clean, d.age_x_sex, CASE WHEN s IS NULL OR s IN ('', 'nan', 'unknown') THEN 'missing' ELSE s END AS anatom_site
  FROM (SELECT DISTINCT * FROM demographics WHERE split = 'train') d
  JOIN site ON site.image = d.image AND site.age_approx IS NOT DISTINCT FROM d.age_approx AND site.sex IS NOT DISTINCT FROM d.sex
),
one AS (
  SELECT * FROM attributes QUALIFY row_number() OVER (PARTITION BY image ORDER BY age_x_sex, anatom_site) = 1
),
rows AS (
  SELECT p.*, coalesce(age_group, 'missing') AS age_group, coalesce(sex_clean, 'missing') AS sex_clean,
    coalesce(anatom_site, 'missing') AS anatom_site, CAST(predicted_diagnosis = final_diagnosis AS INT) AS correct
  FROM (SELECT DISTINCT * FROM model_predictions) p LEFT JOIN one USING (image)
),
overall AS (
  SELECT training_run_id, avg(correct) AS global_accuracy FROM rows GROUP BY ALL
),
slices AS (
  SELECT training_run_id, age_group, sex_clean, anatom_site, final_diagnosis, count(*) AS n, avg(correct) AS accuracy, avg(confidence) AS mean_confidence
  FROM rows GROUP BY training_run_id, CUBE (age_group, sex_clean, anatom_site, final_diagnosis)
),
weak AS (
  SELECT s.* FROM slices s JOIN overall USING (training_run_id)
  WHERE coalesce(age_group, sex_clean, anatom_site, final_diagnosis) IS NOT NULL AND n >= 12
    AND (accuracy <= greatest(0.0, global_accuracy - 0.12) OR coalesce(mean_confidence < 0.42, false))
)
SELECT * FROM weak w WHERE NOT EXISTS (
  SELECT 1 FROM weak b
  WHERE b.training_run_id = w.training_run_id
    AND (b.age_group IS NULL OR b.age_group = w.age_group) AND (b.sex_clean IS NULL OR b.sex_clean = w.sex_clean)
    AND (b.anatom_site IS NULL OR b.anatom_site = w.anatom_site) AND (b.final_diagnosis IS NULL OR b.final_diagnosis = w.final_diagnosis)
    AND (b.age_group, b.sex_clean, b.anatom_site, b.final_diagnosis) IS DISTINCT FROM (w.age_group, w.sex_clean, w.anatom_site, w.final_diagnosis))
