-- Weekly (Monday-based) new cases, deaths and reporting days per country.
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start,
       sum(new_cases) AS new_cases,
       CAST(sum(CASE WHEN trim(new_deaths, ' ') = '' THEN 0 ELSE CAST(trim(new_deaths, ' ') AS BIGINT) END) AS BIGINT) AS new_deaths,
       count(DISTINCT date) AS reporting_days
FROM case_deaths
WHERE continent IS NOT NULL AND date IS NOT NULL
GROUP BY location, week_start
