-- Daily and running doses per continent from the vaccination table's labels.
SELECT continent, date, new_vaccinations,
       CAST(sum(new_vaccinations) OVER (PARTITION BY continent ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_vaccinations
FROM (
  SELECT continent, date, CAST(sum(CASE WHEN trim(new_vaccinations, ' ') = '' THEN 0 ELSE CAST(trim(new_vaccinations, ' ') AS BIGINT) END) AS BIGINT) AS new_vaccinations
  FROM vaccinations
  WHERE continent IS NOT NULL AND date IS NOT NULL
  GROUP BY continent, date
) t
