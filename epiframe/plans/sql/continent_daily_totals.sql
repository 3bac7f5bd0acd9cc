-- New cases and deaths over the country rows of each continent per date.
SELECT continent, date, sum_new_cases, sum_new_deaths,
       (CAST(sum_new_deaths AS DOUBLE) / NULLIF(sum_new_cases, 0)) * 100 AS death_percentage
FROM (
  SELECT continent, date, sum(new_cases) AS sum_new_cases,
         CAST(sum(CASE WHEN trim(new_deaths, ' ') = '' THEN 0 ELSE CAST(trim(new_deaths, ' ') AS BIGINT) END) AS BIGINT) AS sum_new_deaths
  FROM case_deaths
  WHERE continent IS NOT NULL
  GROUP BY continent, date
) t
