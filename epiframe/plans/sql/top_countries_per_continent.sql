-- Five countries with the highest peak death count per continent.
SELECT continent, CAST(rank AS INTEGER) AS rank, location, total_death_count
FROM (
  SELECT continent, location, total_death_count,
         row_number() OVER (PARTITION BY continent ORDER BY total_death_count DESC NULLS LAST, location) AS rank
  FROM (
    SELECT continent, location, max(CASE WHEN trim(total_deaths, ' ') = '' THEN 0 ELSE CAST(trim(total_deaths, ' ') AS BIGINT) END) AS total_death_count
    FROM case_deaths
    WHERE continent IS NOT NULL
    GROUP BY continent, location
  ) p
) r
WHERE rank <= 5
