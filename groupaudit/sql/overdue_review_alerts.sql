WITH clock AS (
  SELECT max(seen) AS now FROM (SELECT entered_at AS seen FROM queue_entries UNION ALL SELECT reviewed_at FROM label_reviews)
),
entered AS (
  SELECT image, min(entered_at) AS entered_at, min(entered_at) + INTERVAL 7 DAY AS due_at
  FROM queue_entries WHERE entered_at IS NOT NULL GROUP BY image
),
first AS (
  SELECT e.image, e.entered_at, e.due_at, min(r.reviewed_at) AS first_review_at
  FROM entered e LEFT JOIN label_reviews r ON r.image = e.image AND r.reviewed_at >= e.entered_at
  GROUP BY ALL
)
SELECT image, entered_at, due_at, first_review_at,
  (epoch_us(coalesce(first_review_at, now)) - epoch_us(due_at)) / 3600000000.0 AS hours_overdue
FROM first, clock
WHERE due_at <= now AND (first_review_at IS NULL OR first_review_at > due_at)
