-- uses: cases, latest
SELECT age_x_sex, count(*) AS cases, count(l.image) AS reviewed_cases,
  count(*) FILTER (WHERE l.review_status = 'request second review') AS disputed_cases,
  count(*) FILTER (WHERE l.review_status IN ('mark uncertain', 'exclude from training')) AS held_out_cases,
  CASE WHEN count(l.image) > 0 THEN 100.0 * count(*) FILTER (WHERE l.review_status = 'request second review') / count(l.image) END AS dispute_pct
FROM (SELECT DISTINCT image, age_x_sex FROM cases WHERE split = 'train') c LEFT JOIN latest l USING (image)
GROUP BY age_x_sex
