-- World new cases against the sum over country rows, per date.
SELECT date, country_new_cases, world_new_cases, world_new_cases - country_new_cases AS difference
FROM (
  SELECT date,
         sum(CASE WHEN continent IS NOT NULL THEN new_cases END) AS country_new_cases,
         sum(CASE WHEN location = 'World' THEN new_cases END) AS world_new_cases
  FROM case_deaths
  WHERE date IS NOT NULL AND (continent IS NOT NULL OR location = 'World')
  GROUP BY date
) t
