-- uses: cases
-- Review-form answers judged against the hidden training label.
WITH s AS (SELECT DISTINCT ON (submission_id) * FROM review_submissions),
lab AS (
  SELECT image, min(diagnosis) AS label,
    (count(*) FILTER (WHERE diagnosis IS NULL) = 0 AND min(diagnosis) = max(diagnosis)) AS label_ok,
    arg_min(age_group, age_x_sex) AS case_age_group, arg_min(sex_clean, age_x_sex) AS case_sex_clean
  FROM cases WHERE split = 'train' GROUP BY image
),
j AS (
  SELECT s.*, lab.label, coalesce(lab.label_ok, false) AS label_ok, lab.case_age_group, lab.case_sex_clean,
    CASE WHEN regexp_replace(coalesce(s.selected_diagnosis, ''), '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g') = ''
         THEN NULL ELSE s.selected_diagnosis END AS chosen,
    regexp_replace(coalesce(s.explanation, ''), '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' AS blank_explanation,
    regexp_replace(coalesce(s.notes, ''), '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' AS blank_notes,
    regexp_replace(coalesce(s.action, ''), '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> '' AS has_action,
    CASE WHEN regexp_replace(coalesce(s.confidence, ''), '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g') = ''
         THEN NULL ELSE s.confidence END AS given_confidence
  FROM s LEFT JOIN lab USING (image)
),
r AS (
  SELECT *,
    CASE WHEN NOT label_ok THEN 'unknown case'
         WHEN form = 'initial' AND has_action THEN NULL
         WHEN form IN ('initial', 'rereview') AND chosen IS NULL THEN 'no diagnosis'
         WHEN form = 'initial' AND chosen <> label AND blank_explanation THEN 'no explanation'
         WHEN form = 'rereview' AND chosen <> label AND blank_notes THEN 'no explanation'
         WHEN form NOT IN ('initial', 'rereview') THEN 'unknown form' END AS rejection_reason
  FROM j
)
SELECT submission_id, image, form, rejection_reason IS NULL AS accepted, rejection_reason,
  CASE WHEN rejection_reason IS NULL THEN
    CASE WHEN form = 'initial' AND has_action THEN action WHEN chosen = label THEN 'confirm labels' ELSE 'request second review' END END AS review_status,
  CASE WHEN rejection_reason IS NULL THEN selected_diagnosis END AS reviewed_diagnosis,
  CASE WHEN rejection_reason IS NULL THEN case_age_group END AS reviewed_age,
  CASE WHEN rejection_reason IS NULL THEN case_sex_clean END AS reviewed_sex,
  CASE WHEN rejection_reason IS NULL THEN coalesce(given_confidence,
    CASE WHEN form = 'initial' AND has_action THEN 'low' WHEN form = 'initial' AND chosen <> label THEN 'low' ELSE 'medium' END) END AS reviewer_confidence,
  CASE WHEN rejection_reason IS NULL THEN
    CASE WHEN form = 'initial' AND has_action THEN coalesce(notes, '')
         WHEN form = 'initial' AND chosen = label THEN coalesce(notes, '')
         WHEN form = 'initial' THEN 'Disagreement with ground truth ' || label || ': ' || coalesce(explanation, '')
         WHEN chosen = label THEN 'Post-training rereview confirmed. ' || coalesce(notes, '')
         ELSE 'Post-training disagreement with ground truth ' || label || ': ' || coalesce(notes, '') END END AS reviewer_notes,
  CASE WHEN rejection_reason IS NULL THEN submitted_at END AS reviewed_at
FROM r
