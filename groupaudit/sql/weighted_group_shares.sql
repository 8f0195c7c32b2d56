-- uses: weights
SELECT age_x_sex, rows, rows / sum(rows) OVER () AS row_share, weight_sum, weight_sum / sum(weight_sum) OVER () AS weight_share,
  held_out_rows
FROM (SELECT age_x_sex, count(*) AS rows, coalesce(sum(sample_weight), 0.0) AS weight_sum,
             count(*) FILTER (WHERE training_gate = 'hold_out') AS held_out_rows FROM weights GROUP BY age_x_sex)
