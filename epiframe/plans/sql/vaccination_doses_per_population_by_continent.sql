-- Running doses per 100 inhabitants of each continent, from each location's latest valid population.
WITH places AS (
  SELECT rtrim(location, ' ') AS location, continent, population FROM case_deaths
  WHERE subregion IS NULL AND trim(continent, ' ') <> '' AND population > 0
  QUALIFY row_number() OVER (PARTITION BY rtrim(location, ' ') ORDER BY date DESC, loaded_at DESC, population DESC, continent DESC) = 1
),
people AS (SELECT continent, sum(population) AS population FROM places GROUP BY continent),
days AS (
  SELECT p.continent, v.date, sum(CASE WHEN trim(v.new_vaccinations, ' ') = '' THEN 0 ELSE CAST(trim(v.new_vaccinations, ' ') AS BIGINT) END) AS doses
  FROM vaccinations v JOIN places p ON p.location = rtrim(v.location, ' ') GROUP BY p.continent, v.date
),
running AS (SELECT continent, date, CAST(sum(doses) OVER (PARTITION BY continent ORDER BY date) AS BIGINT) AS total FROM days)
SELECT r.continent, r.date, p.population, r.total AS running_vaccinations, r.total / p.population * 100 AS doses_per_100
FROM running r JOIN people p USING (continent)
