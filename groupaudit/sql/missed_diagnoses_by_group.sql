-- uses: predictions
WITH g AS (
  SELECT training_run_id, 'age_x_sex' AS attribute, age_x_sex AS group_value, final_diagnosis AS t, predicted_diagnosis AS p FROM predictions
  UNION ALL SELECT training_run_id, 'sex_clean', sex_clean, final_diagnosis, predicted_diagnosis FROM predictions
  UNION ALL SELECT training_run_id, 'age_group', age_group, final_diagnosis, predicted_diagnosis FROM predictions
),
keys AS (
  SELECT training_run_id, attribute, group_value, t AS diagnosis FROM g
  UNION SELECT training_run_id, attribute, group_value, p FROM g
),
m AS (
  SELECT k.training_run_id, k.diagnosis, k.attribute, k.group_value,
    count(*) FILTER (WHERE t = diagnosis) AS cases,
    count(*) FILTER (WHERE t = diagnosis AND p <> diagnosis) AS missed,
    count(*) FILTER (WHERE t <> diagnosis AND p = diagnosis) AS false_alarms,
    count(*) FILTER (WHERE t <> diagnosis) AS others
  FROM keys k JOIN g USING (training_run_id, attribute, group_value)
  GROUP BY ALL
),
r AS (SELECT *, CASE WHEN cases > 0 THEN (cases - missed) / cases END AS recall FROM m)
SELECT training_run_id, diagnosis, attribute, group_value, cases, missed, recall, false_alarms,
  CASE WHEN others > 0 THEN false_alarms / others END AS false_alarm_rate,
  CASE WHEN cases >= 12 THEN 100.0 * (max(recall) FILTER (WHERE cases >= 12) OVER (PARTITION BY training_run_id, diagnosis, attribute) - recall) END AS recall_gap_pp
FROM r
