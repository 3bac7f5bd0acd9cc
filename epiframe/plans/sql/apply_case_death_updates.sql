-- Case table with good updates merged in, newest delivery per key winning.
WITH good AS (
  SELECT * FROM case_death_updates
  WHERE location IS NOT NULL AND date IS NOT NULL
    AND (total_deaths IS NULL OR (trim(total_deaths, ' ') = '' OR (regexp_full_match(trim(total_deaths, ' '), '[+-]?[0-9]+') AND try_cast(trim(total_deaths, ' ') AS BIGINT) IS NOT NULL)))
    AND (new_deaths IS NULL OR (trim(new_deaths, ' ') = '' OR (regexp_full_match(trim(new_deaths, ' '), '[+-]?[0-9]+') AND try_cast(trim(new_deaths, ' ') AS BIGINT) IS NOT NULL)))
),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location, subregion, date ORDER BY loaded_at DESC, update_id DESC) AS rn
    FROM good
  ) t WHERE rn = 1
)
SELECT c.iso_code, c.continent, c.location, c.subregion, c.date, c.population, c.total_cases, c.new_cases,
       c.new_cases_smoothed, c.total_deaths, c.new_deaths, c.reproduction_rate, c.icu_patients, c.loaded_at
FROM case_deaths c
WHERE NOT EXISTS (
  SELECT 1 FROM w WHERE w.location = c.location AND w.subregion IS NOT DISTINCT FROM c.subregion AND w.date = c.date
)
UNION ALL
SELECT iso_code, continent, location, subregion, date, population, total_cases, new_cases,
       CAST(NULL AS DOUBLE), total_deaths, new_deaths, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), loaded_at
FROM w
