-- uses: cases, latest
SELECT age_x_sex, count(*) AS reviewed_rows, count(*) FILTER (WHERE l.reviewed_diagnosis = c.diagnosis) AS agreeing_rows,
  100.0 * count(*) FILTER (WHERE l.reviewed_diagnosis = c.diagnosis) / count(*) AS agreement_pct,
  count(*) FILTER (WHERE l.reviewer_confidence = 'high') AS high_confidence_rows,
  count(*) FILTER (WHERE l.reviewer_confidence = 'medium') AS medium_confidence_rows,
  count(*) FILTER (WHERE l.reviewer_confidence = 'low') AS low_confidence_rows,
  count(*) FILTER (WHERE l.reviewer_confidence IS NULL OR l.reviewer_confidence NOT IN ('high', 'medium', 'low')) AS other_confidence_rows
FROM (SELECT image, diagnosis, age_x_sex FROM cases WHERE split = 'train') c
JOIN latest l USING (image)
WHERE l.reviewed_diagnosis IS NOT NULL AND l.reviewed_diagnosis <> ''
GROUP BY age_x_sex
