WITH entered AS (
  SELECT image, min(entered_at) AS entered_at FROM queue_entries WHERE entered_at IS NOT NULL GROUP BY image
),
first AS (
  SELECT e.image, e.entered_at, min(r.reviewed_at) AS reviewed_at
  FROM entered e LEFT JOIN label_reviews r ON r.image = e.image AND r.reviewed_at >= e.entered_at
  GROUP BY ALL
),
waits AS (
  SELECT CAST(entered_at AS DATE) AS entry_day, reviewed_at,
    (epoch_us(reviewed_at) - epoch_us(entered_at)) / 3600000000.0 AS hours
  FROM first
)
SELECT entry_day, count(*) AS entered, count(reviewed_at) AS reviewed, count(*) - count(reviewed_at) AS waiting,
  avg(hours) AS mean_hours, median(hours) AS median_hours, max(hours) AS max_hours
FROM waits GROUP BY entry_day
