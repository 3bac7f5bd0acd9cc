-- Latest row of every country series with its case fatality.
SELECT location, subregion, date, total_cases, total_deaths,
       (CAST(CASE WHEN trim(total_deaths, ' ') = '' THEN 0 ELSE CAST(trim(total_deaths, ' ') AS BIGINT) END AS DOUBLE) / NULLIF(total_cases, 0)) * 100 AS death_percentage
FROM (
  SELECT *, row_number() OVER (PARTITION BY location, subregion
           ORDER BY date DESC, total_cases DESC NULLS LAST, CASE WHEN trim(total_deaths, ' ') = '' THEN 0 ELSE CAST(trim(total_deaths, ' ') AS BIGINT) END DESC NULLS LAST, total_deaths DESC NULLS LAST) AS rn
  FROM case_deaths WHERE continent IS NOT NULL AND date IS NOT NULL
) t WHERE rn = 1
