-- uses: rereview, decisions
WITH q AS (SELECT image, rereview_reason FROM rereview WHERE training_run_id = (SELECT max(training_run_id) FROM model_predictions)),
d AS (
  SELECT image, count(*) AS submitted, count(*) FILTER (WHERE accepted) AS accepted_n,
    max_by(review_status, submission_id) FILTER (WHERE accepted) AS latest_status
  FROM decisions WHERE form = 'rereview' GROUP BY image
)
SELECT rereview_reason, count(*) AS queued,
  count(*) FILTER (WHERE accepted_n > 0 AND latest_status = 'confirm labels') AS confirmed,
  count(*) FILTER (WHERE accepted_n > 0 AND latest_status = 'request second review') AS disputed,
  count(*) FILTER (WHERE coalesce(accepted_n, 0) = 0 AND coalesce(submitted, 0) > 0) AS rejected_only,
  count(*) FILTER (WHERE coalesce(submitted, 0) = 0) AS untouched
FROM q LEFT JOIN d USING (image) GROUP BY rereview_reason
