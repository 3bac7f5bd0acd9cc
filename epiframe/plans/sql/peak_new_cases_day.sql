-- Earliest day of the largest new cases per country series.
SELECT location, subregion, min(date) AS peak_date, max(new_cases) AS peak_new_cases
FROM (
  SELECT location, subregion, date, new_cases,
         max(new_cases) OVER (PARTITION BY location, subregion) AS top
  FROM case_deaths
  WHERE continent IS NOT NULL AND new_cases IS NOT NULL AND date IS NOT NULL
) t
WHERE new_cases = top
GROUP BY location, subregion
