WITH r AS (SELECT DISTINCT ON (review_seq) * FROM label_reviews),
latest AS (SELECT image, review_status FROM (SELECT *, row_number() OVER (PARTITION BY image ORDER BY review_seq DESC) AS rn FROM r) WHERE rn = 1),
per AS (SELECT image, count(*) AS reviews, count(DISTINCT reviewed_diagnosis) FILTER (WHERE reviewed_diagnosis <> '') AS distinct_diagnoses
        FROM r GROUP BY image)
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, image) AS INTEGER) AS rank, per.image, reviews, distinct_diagnoses,
  latest.review_status AS latest_status
FROM per JOIN latest USING (image)
QUALIFY rank <= 20
