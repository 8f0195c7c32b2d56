-- uses: status
SELECT age_x_sex, count(*) AS queue_rows, count(*) FILTER (WHERE review_status = 'pending') AS pending_rows,
       count(*) - count(*) FILTER (WHERE review_status = 'pending') AS reviewed_rows,
       100.0 * (count(*) - count(*) FILTER (WHERE review_status = 'pending')) / count(*) AS reviewed_pct
FROM status GROUP BY age_x_sex
