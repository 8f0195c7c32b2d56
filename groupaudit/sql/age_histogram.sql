-- uses: cases
WITH aged AS (SELECT split, age FROM cases WHERE age IS NOT NULL),
rng AS (
  SELECT CASE WHEN min(age) = max(age) THEN min(age) - 0.5 ELSE min(age) END AS lo,
         CASE WHEN min(age) = max(age) THEN max(age) + 0.5 ELSE max(age) END AS hi FROM aged
),
binned AS (
  SELECT a.split, least(CAST(floor((a.age - r.lo) / ((r.hi - r.lo) / 20)) AS INTEGER) + 1, 20) AS bin FROM aged a, rng r
),
splits AS (SELECT split, count(*) AS split_n FROM aged GROUP BY split)
SELECT s.split, CAST(b.bin AS INTEGER) AS bin, r.lo + (b.bin - 1) * (r.hi - r.lo) / 20 AS bin_start,
  r.lo + b.bin * (r.hi - r.lo) / 20 AS bin_end, coalesce(c.n, 0) AS n,
  coalesce(c.n, 0) / (s.split_n * ((r.hi - r.lo) / 20)) AS density
FROM splits s CROSS JOIN range(1, 21) b(bin) CROSS JOIN rng r
LEFT JOIN (SELECT split, bin, count(*) AS n FROM binned GROUP BY ALL) c ON c.split = s.split AND c.bin = b.bin
