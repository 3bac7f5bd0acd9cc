-- Reporting days missing between each series' first and last day.
WITH d AS (SELECT DISTINCT location, subregion, date FROM case_deaths WHERE date IS NOT NULL),
g AS (
  SELECT location, subregion, date,
         date_diff('day', lag(date) OVER (PARTITION BY location, subregion ORDER BY date), date) - 1 AS gap
  FROM d
)
SELECT location, subregion, min(date) AS first_date, max(date) AS last_date,
       count(*) AS reported_days,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY location, subregion
