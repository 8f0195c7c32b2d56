-- uses: cases
SELECT split, count(*) AS rows, count(DISTINCT image) AS unique_images,
  count(*) FILTER (WHERE age IS NULL) AS age_missing, count(*) FILTER (WHERE sex_clean = 'missing') AS sex_missing,
  count(*) FILTER (WHERE diagnosis IS NULL) AS diagnosis_missing,
  avg(age) AS age_mean, median(age) AS age_median, min(age) AS age_min, max(age) AS age_max,
  100.0 * count(*) / sum(count(*)) OVER () AS share_of_total_pct
FROM cases GROUP BY split
