-- Aggregate-area rows other than the world, counts converted, by area then date.
SELECT location, date, population, total_cases, new_cases,
       CASE WHEN trim(total_deaths, ' ') = '' THEN 0 ELSE CAST(trim(total_deaths, ' ') AS BIGINT) END AS total_deaths,
       CASE WHEN trim(new_deaths, ' ') = '' THEN 0 ELSE CAST(trim(new_deaths, ' ') AS BIGINT) END AS new_deaths
FROM case_deaths
WHERE continent IS NULL AND location IS NOT NULL AND location <> 'World'
ORDER BY location, date NULLS FIRST
