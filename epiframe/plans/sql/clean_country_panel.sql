-- One row per country and day: the latest row of each table, repeats and padded names merged.
WITH c AS (
  SELECT * EXCLUDE (location, total_deaths, new_deaths), rtrim(location, ' ') AS location,
         CASE WHEN trim(total_deaths, ' ') = '' THEN 0 ELSE CAST(trim(total_deaths, ' ') AS BIGINT) END AS total_deaths,
         CASE WHEN trim(new_deaths, ' ') = '' THEN 0 ELSE CAST(trim(new_deaths, ' ') AS BIGINT) END AS new_deaths
  FROM case_deaths WHERE continent IS NOT NULL AND subregion IS NULL
  QUALIFY row_number() OVER (PARTITION BY rtrim(location, ' '), date ORDER BY loaded_at DESC, continent DESC, population DESC NULLS LAST,
    total_cases DESC NULLS LAST, new_cases DESC NULLS LAST, total_deaths DESC NULLS LAST, new_deaths DESC NULLS LAST) = 1
),
v AS (
  SELECT rtrim(location, ' ') AS location, date,
         CASE WHEN trim(new_vaccinations, ' ') = '' THEN 0 ELSE CAST(trim(new_vaccinations, ' ') AS BIGINT) END AS doses
  FROM vaccinations
  QUALIFY row_number() OVER (PARTITION BY rtrim(location, ' '), date ORDER BY loaded_at DESC, doses DESC NULLS LAST) = 1
),
days AS (
  SELECT coalesce(c.location, v.location) AS place, coalesce(c.date, v.date) AS day, c.*, v.doses
  FROM c FULL JOIN v ON c.location = v.location AND c.date = v.date
  WHERE coalesce(c.location, v.location) IN (SELECT location FROM c)
),
totals AS (SELECT *, CAST(sum(doses) OVER (PARTITION BY place ORDER BY day) AS BIGINT) AS running FROM days)
SELECT continent, place AS location, day AS date, population, total_cases, new_cases, total_deaths, new_deaths,
       doses AS new_vaccinations, running AS running_vaccinations,
       total_deaths / nullif(total_cases, 0) * 100 AS death_percentage,
       total_cases / nullif(population, 0) * 100 AS infected_percentage,
       running / nullif(population, 0) * 100 AS doses_per_100
FROM totals
