-- uses: post_records, latest
WITH newest AS (SELECT * FROM post_records QUALIFY row_number() OVER (PARTITION BY image ORDER BY review_seq DESC) = 1)
SELECT *, true AS from_post FROM newest
UNION ALL
SELECT *, false FROM latest WHERE image NOT IN (SELECT image FROM newest)
