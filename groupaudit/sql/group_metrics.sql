-- uses: group_metrics
SELECT * FROM group_metrics
