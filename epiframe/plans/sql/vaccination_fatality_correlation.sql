-- Per month, Spearman correlation of doses given before the month per inhabitant and case fatality.
WITH c AS (
  SELECT rtrim(location, ' ') AS location, CAST(date_trunc('month', date) AS DATE) AS month, new_cases, population,
         CASE WHEN trim(new_deaths, ' ') = '' THEN 0 ELSE CAST(trim(new_deaths, ' ') AS BIGINT) END AS new_deaths
  FROM case_deaths WHERE continent IS NOT NULL AND subregion IS NULL
),
people AS (SELECT location, max(population) AS population FROM c GROUP BY location),
months AS (SELECT location, month, sum(new_cases) AS cases, sum(new_deaths) AS deaths FROM c GROUP BY location, month),
entered AS (
  SELECT m.month, m.deaths / m.cases AS fatality,
         coalesce((SELECT sum(CASE WHEN trim(v.new_vaccinations, ' ') = '' THEN 0 ELSE CAST(trim(v.new_vaccinations, ' ') AS BIGINT) END)
                   FROM vaccinations v WHERE rtrim(v.location, ' ') = m.location AND v.date < m.month), 0) / p.population AS coverage
  FROM months m JOIN people p USING (location) WHERE m.cases > 0 AND p.population > 0 AND m.deaths IS NOT NULL
),
ranked AS (
  SELECT month, rank() OVER (PARTITION BY month ORDER BY fatality) + (count(*) OVER (PARTITION BY month, fatality) - 1) / 2 AS f,
         rank() OVER (PARTITION BY month ORDER BY coverage) + (count(*) OVER (PARTITION BY month, coverage) - 1) / 2 AS v
  FROM entered
)
SELECT month, count(*) AS countries, CASE WHEN min(f) < max(f) AND min(v) < max(v) THEN round(corr(v, f), 6) END AS correlation
FROM ranked GROUP BY month
