-- uses: cases, latest
-- Training rows with the latest review applied: final label and training gate.
SELECT c.image, c.diagnosis, c.age_group, c.sex_clean, c.age_x_sex,
  coalesce(CASE WHEN l.reviewed_diagnosis <> '' THEN l.reviewed_diagnosis END, c.diagnosis) AS final_diagnosis,
  CASE WHEN l.review_status IN ('exclude from training', 'mark uncertain') THEN 'hold_out' ELSE 'train' END AS training_gate
FROM cases c LEFT JOIN latest l USING (image) WHERE c.split = 'train'
