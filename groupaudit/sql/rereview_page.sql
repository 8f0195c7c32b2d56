-- uses: rereview
SELECT CAST(row_number() OVER (ORDER BY rereview_reason, confidence NULLS LAST, image) AS INTEGER) AS position,
  training_run_id, image, diagnosis, predicted_diagnosis, age_x_sex, confidence, rereview_reason
FROM rereview WHERE training_run_id = (SELECT max(training_run_id) FROM model_predictions)
QUALIFY position <= 200
