-- Deaths as a percentage of cases on every country row.
SELECT location, subregion, date, total_cases, total_deaths,
       (CAST(CASE WHEN trim(total_deaths, ' ') = '' THEN 0 ELSE CAST(trim(total_deaths, ' ') AS BIGINT) END AS DOUBLE) / NULLIF(total_cases, 0)) * 100 AS death_percentage
FROM case_deaths
WHERE continent IS NOT NULL
