-- uses: cases, status, rereview
SELECT
  (SELECT count(*) FROM cases WHERE split = 'train') AS train_rows,
  (SELECT count(*) FROM cases WHERE split = 'test') AS test_rows,
  (SELECT count(*) FROM cases) AS total_rows,
  (SELECT count(*) FROM status) AS queue_rows,
  (SELECT count(*) FROM status WHERE review_status = 'pending') AS pending_rows,
  (SELECT count(DISTINCT image) FROM label_reviews) AS reviewed_cases,
  (SELECT count(*) FROM rereview WHERE training_run_id = (SELECT max(training_run_id) FROM model_predictions)) AS rereview_rows,
  (SELECT count(*) FROM status WHERE review_reason = 'missing age or sex metadata') AS missing_rows,
  (SELECT count(*) FROM status WHERE review_reason = 'underrepresented age x sex group') AS underrepresented_rows,
  (SELECT count(*) FROM status WHERE review_reason = 'rare diagnosis within age x sex group') AS rare_rows
