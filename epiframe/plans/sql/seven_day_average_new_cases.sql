-- Trailing seven-day mean of new cases per series and day, exact repeats once.
WITH r AS (SELECT DISTINCT * FROM case_deaths WHERE date IS NOT NULL),
d AS (
  SELECT location, subregion, date, sum(new_cases) AS s, max(new_cases_smoothed) AS published
  FROM r GROUP BY location, subregion, date
),
a AS (
  SELECT location, subregion, date, published,
         sum(s) OVER (PARTITION BY location, subregion ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0
           AS average_new_cases
  FROM d
)
SELECT location, subregion, date, average_new_cases, published, published - average_new_cases AS difference FROM a
