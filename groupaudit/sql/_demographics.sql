-- Cleaned sex, numeric age, age group and their intersection per metadata row.
SELECT image, split, age_approx, sex, sex_clean, age,
  CASE WHEN age >= 0 AND age < 20 THEN '<20' WHEN age >= 20 AND age < 30 THEN '20-29'
       WHEN age >= 30 AND age < 40 THEN '30-39' WHEN age >= 40 AND age < 50 THEN '40-49'
       WHEN age >= 50 AND age < 60 THEN '50-59' WHEN age >= 60 AND age < 70 THEN '60-69'
       WHEN age >= 70 AND age < 80 THEN '70-79' WHEN age >= 80 AND age < 120 THEN '80+'
       ELSE 'missing' END AS age_group,
  (CASE WHEN age >= 0 AND age < 20 THEN '<20' WHEN age >= 20 AND age < 30 THEN '20-29'
       WHEN age >= 30 AND age < 40 THEN '30-39' WHEN age >= 40 AND age < 50 THEN '40-49'
       WHEN age >= 50 AND age < 60 THEN '50-59' WHEN age >= 60 AND age < 70 THEN '60-69'
       WHEN age >= 70 AND age < 80 THEN '70-79' WHEN age >= 80 AND age < 120 THEN '80+'
       ELSE 'missing' END) || ' | ' || sex_clean AS age_x_sex
FROM (
  SELECT image, split, age_approx, sex,
    CASE WHEN sx IS NULL OR sx IN ('', 'nan', 'unknown') THEN 'missing' ELSE sx END AS sex_clean,
    CASE WHEN regexp_full_match(ax, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(ax AS DOUBLE) END AS age
  FROM (
    SELECT *,
      lower(regexp_replace(sex, '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS sx,
      regexp_replace(age_approx, '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g') AS ax
    FROM lesion_metadata
  )
)
