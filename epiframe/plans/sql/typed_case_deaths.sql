-- Case rows with death counts as 64-bit integers.
SELECT iso_code, continent, location, subregion, date, population, total_cases, new_cases, new_cases_smoothed,
       CASE WHEN trim(total_deaths, ' ') = '' THEN 0 ELSE CAST(trim(total_deaths, ' ') AS BIGINT) END AS total_deaths, CASE WHEN trim(new_deaths, ' ') = '' THEN 0 ELSE CAST(trim(new_deaths, ' ') AS BIGINT) END AS new_deaths,
       reproduction_rate, icu_patients, loaded_at
FROM case_deaths
