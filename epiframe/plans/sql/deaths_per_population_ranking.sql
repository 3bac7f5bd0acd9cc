-- Peak deaths per million inhabitants per country, national rows only.
SELECT location, total_death_count, population,
       (CAST(total_death_count AS DOUBLE) / NULLIF(population, 0)) * 1000000 AS deaths_per_million
FROM (
  SELECT location, max(CASE WHEN trim(total_deaths, ' ') = '' THEN 0 ELSE CAST(trim(total_deaths, ' ') AS BIGINT) END) AS total_death_count, max(population) AS population
  FROM case_deaths
  WHERE continent IS NOT NULL AND subregion IS NULL
  GROUP BY location
) t
ORDER BY deaths_per_million DESC NULLS LAST, location
