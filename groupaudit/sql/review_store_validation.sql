WITH r AS (SELECT DISTINCT ON (review_seq) * FROM label_reviews),
k AS (SELECT DISTINCT image AS known FROM lesion_metadata),
f AS (SELECT r.*, k.known IS NOT NULL AS is_known FROM r LEFT JOIN k ON k.known = r.image),
c AS (
  SELECT 'image' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE image IS NOT NULL AND image <> '' AND is_known) AS valid_rows,
    count(*) FILTER (WHERE image IS NULL) AS null_rows, count(*) FILTER (WHERE image = '') AS empty_rows FROM f
  UNION ALL SELECT 'review_status', count(*),
    count(*) FILTER (WHERE review_status IN ('confirm labels', 'request second review', 'mark uncertain', 'exclude from training')),
    count(*) FILTER (WHERE review_status IS NULL), count(*) FILTER (WHERE review_status = '') FROM f
  UNION ALL SELECT 'reviewed_diagnosis', count(*),
    count(*) FILTER (WHERE reviewed_diagnosis IN ('MEL', 'NV', 'BCC', 'AK', 'BKL', 'DF', 'VASC', 'SCC')),
    count(*) FILTER (WHERE reviewed_diagnosis IS NULL), count(*) FILTER (WHERE reviewed_diagnosis = '') FROM f
  UNION ALL SELECT 'reviewer_confidence', count(*),
    count(*) FILTER (WHERE reviewer_confidence IN ('high', 'medium', 'low')),
    count(*) FILTER (WHERE reviewer_confidence IS NULL), count(*) FILTER (WHERE reviewer_confidence = '') FROM f
  UNION ALL SELECT 'reviewed_at', count(*), count(*) FILTER (WHERE reviewed_at IS NOT NULL),
    count(*) FILTER (WHERE reviewed_at IS NULL), 0 FROM f
)
SELECT column_name, rows, valid_rows, null_rows, empty_rows, rows - valid_rows - null_rows - empty_rows AS invalid_rows FROM c
