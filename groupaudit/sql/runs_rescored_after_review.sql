-- uses: predictions, latest
WITH p AS (
  SELECT p.*, coalesce(l.review_status IN ('mark uncertain', 'exclude from training'), false) AS held,
    CASE WHEN coalesce(l.reviewed_diagnosis, '') = '' THEN p.final_diagnosis ELSE l.reviewed_diagnosis END AS label_now
  FROM predictions p LEFT JOIN latest l USING (image)
),
runs AS (
  SELECT training_run_id, avg(CAST(correct AS INT)) AS overall_then,
    avg(CAST(predicted_diagnosis = label_now AS INT)) FILTER (WHERE NOT held) AS overall_now
  FROM p GROUP BY training_run_id
),
g AS (
  SELECT training_run_id, age_x_sex, count(*) AS n, count(*) FILTER (WHERE held) AS held_out,
    count(*) FILTER (WHERE NOT held AND label_now <> final_diagnosis) AS relabeled,
    avg(CAST(correct AS INT)) AS accuracy_then,
    avg(CAST(predicted_diagnosis = label_now AS INT)) FILTER (WHERE NOT held) AS accuracy_now,
    avg(confidence) AS confidence_then, avg(confidence) FILTER (WHERE NOT held) AS confidence_now
  FROM p GROUP BY ALL
)
SELECT training_run_id, age_x_sex, n, held_out, relabeled, accuracy_then, accuracy_now,
  n >= 12 AND (accuracy_then <= greatest(0.0, overall_then - 0.12) OR coalesce(confidence_then < 0.42, false)) AS weak_then,
  n - held_out >= 12 AND (accuracy_now <= greatest(0.0, overall_now - 0.12) OR coalesce(confidence_now < 0.42, false)) AS weak_now
FROM g JOIN runs USING (training_run_id)
