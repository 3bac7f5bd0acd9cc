-- Running sum of new cases against reported cumulative cases, per dated row.
SELECT location, subregion, date, total_cases, running_new_cases, total_cases - running_new_cases AS gap
FROM (
  SELECT location, subregion, date, total_cases,
         sum(new_cases) OVER (PARTITION BY location, subregion ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS running_new_cases
  FROM case_deaths WHERE date IS NOT NULL
) t
