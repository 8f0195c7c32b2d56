-- uses: cases
WITH obs AS (
  SELECT split, attribute, value, count(*) AS n FROM (
    SELECT split, 'sex_clean' AS attribute, sex_clean AS value FROM cases
    UNION ALL SELECT split, 'age_group', age_group FROM cases
    UNION ALL SELECT split, 'diagnosis', diagnosis FROM cases WHERE diagnosis IS NOT NULL
  ) GROUP BY ALL
),
vals AS (
  SELECT DISTINCT attribute, value FROM obs
  UNION SELECT 'age_group', v FROM (VALUES ('<20'), ('20-29'), ('30-39'), ('40-49'), ('50-59'), ('60-69'), ('70-79'), ('80+'), ('missing')) t(v)
),
splits AS (SELECT DISTINCT split FROM obs),
grid AS (
  SELECT v.attribute, v.value, s.split, coalesce(o.n, 0) AS n
  FROM vals v CROSS JOIN splits s LEFT JOIN obs o ON o.attribute = v.attribute AND o.value = v.value AND o.split = s.split
),
totals AS (SELECT attribute, value, sum(n) AS total FROM grid GROUP BY ALL)
SELECT g.attribute, g.value, g.split, CAST(g.n AS BIGINT) AS n,
  CAST(CASE WHEN g.attribute = 'age_group'
            THEN list_position(['<20', '20-29', '30-39', '40-49', '50-59', '60-69', '70-79', '80+', 'missing'], g.value)
            ELSE row_number() OVER (PARTITION BY g.attribute, g.split ORDER BY t.total DESC, g.value) END AS INTEGER) AS position
FROM grid g JOIN totals t USING (attribute, value)
