-- First day with doses per location, and doses per 100 inhabitants in its first year.
WITH d AS (
  SELECT location, date, CASE WHEN trim(new_vaccinations, ' ') = '' THEN 0 ELSE CAST(trim(new_vaccinations, ' ') AS BIGINT) END AS n FROM vaccinations WHERE date IS NOT NULL
),
s AS (SELECT location, min(date) AS rollout_date FROM d WHERE n > 0 GROUP BY location),
y AS (
  SELECT s.location, s.rollout_date, CAST(sum(d.n) AS BIGINT) AS doses_first_year
  FROM s JOIN d ON d.location = s.location
  WHERE d.date >= s.rollout_date AND d.date <= s.rollout_date + INTERVAL 364 DAY
  GROUP BY s.location, s.rollout_date
),
p AS (SELECT location, max(population) AS population FROM case_deaths WHERE subregion IS NULL GROUP BY location)
SELECT y.location, y.rollout_date, y.doses_first_year, p.population,
       (CAST(y.doses_first_year AS DOUBLE) / NULLIF(p.population, 0)) * 100 AS doses_per_100
FROM y LEFT JOIN p ON y.location = p.location
