-- Countries whose national rows carry several population values.
WITH v AS (
  SELECT DISTINCT location, date, population
  FROM case_deaths
  WHERE continent IS NOT NULL AND subregion IS NULL AND population IS NOT NULL
),
l AS (
  SELECT location, count(DISTINCT population) AS population_values,
         min(population) AS min_population, max(population) AS max_population, min(date) AS base_date
  FROM v GROUP BY location HAVING count(DISTINCT population) >= 2
),
b AS (
  SELECT v.location, count(*) AS base_values, max(v.population) AS base_population
  FROM v JOIN l ON v.location = l.location AND v.date = l.base_date
  GROUP BY v.location
),
c AS (
  SELECT v.location, min(v.date) AS change_date
  FROM v JOIN b ON v.location = b.location
  WHERE v.date IS NOT NULL AND v.population <> b.base_population
  GROUP BY v.location
)
SELECT l.location, l.population_values,
       CASE WHEN b.base_values = 1 THEN c.change_date END AS first_change_date,
       l.min_population, l.max_population
FROM l LEFT JOIN b ON l.location = b.location LEFT JOIN c ON l.location = c.location
