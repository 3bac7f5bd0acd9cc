-- Coverage rows of every continent, as stored per continent.
SELECT *, (CAST(rolling_total_vaccinations AS DOUBLE) / NULLIF(population, 0)) * 100 AS rolling_vaccination_percentage
FROM (
  SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations,
         CAST(sum(CASE WHEN trim(v.new_vaccinations, ' ') = '' THEN 0 ELSE CAST(trim(v.new_vaccinations, ' ') AS BIGINT) END)
           OVER (PARTITION BY c.location ORDER BY c.date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS rolling_total_vaccinations
  FROM case_deaths c JOIN vaccinations v ON c.location = v.location AND c.date = v.date
  WHERE c.continent IS NOT NULL
) t
