-- Complete daily series per series with the last known totals carried forward.
WITH d AS (
  SELECT location, subregion, date, max(total_cases) AS c, max(CASE WHEN trim(total_deaths, ' ') = '' THEN 0 ELSE CAST(trim(total_deaths, ' ') AS BIGINT) END) AS dth
  FROM case_deaths WHERE date IS NOT NULL
  GROUP BY location, subregion, date
),
s AS (SELECT location, subregion, min(date) AS f, max(date) AS l FROM d GROUP BY location, subregion),
sp AS (
  SELECT s.location, s.subregion, CAST(g.generate_series AS DATE) AS date
  FROM s, generate_series(s.f::TIMESTAMP, s.l::TIMESTAMP, INTERVAL 1 DAY) AS g
),
j AS (
  SELECT sp.location, sp.subregion, sp.date, d.c, d.dth
  FROM sp LEFT JOIN d ON sp.location = d.location AND sp.subregion IS NOT DISTINCT FROM d.subregion AND sp.date = d.date
)
SELECT location, subregion, date,
       last_value(c IGNORE NULLS) OVER w AS total_cases,
       last_value(dth IGNORE NULLS) OVER w AS total_deaths,
       c IS NULL AS filled
FROM j
WINDOW w AS (PARTITION BY location, subregion ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
