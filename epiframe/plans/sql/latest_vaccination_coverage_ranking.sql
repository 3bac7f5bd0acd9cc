-- Countries ranked by running doses per 100 inhabitants on their latest day.
WITH cov AS (
  SELECT c.location, c.date,
         CAST(sum(CASE WHEN trim(v.new_vaccinations, ' ') = '' THEN 0 ELSE CAST(trim(v.new_vaccinations, ' ') AS BIGINT) END)
           OVER (PARTITION BY c.location ORDER BY c.date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total,
         c.population
  FROM case_deaths c JOIN vaccinations v ON c.location = v.location AND c.date = v.date
  WHERE c.continent IS NOT NULL
),
pct AS (
  SELECT location, date, total, (CAST(total AS DOUBLE) / NULLIF(population, 0)) * 100 AS p FROM cov
),
latest AS (SELECT location, max(date) AS latest_date FROM pct GROUP BY location)
SELECT l.location, l.latest_date, max(p.total) AS rolling_total_vaccinations, max(p.p) AS rolling_vaccination_percentage
FROM latest l JOIN pct p ON p.location = l.location AND p.date = l.latest_date
GROUP BY l.location, l.latest_date
ORDER BY rolling_vaccination_percentage DESC NULLS LAST, l.location
