-- Country death ranking before and after the newest good correction of each key is merged in.
WITH good AS (
  SELECT * FROM case_death_updates
  WHERE location IS NOT NULL AND date IS NOT NULL
    AND (total_deaths IS NULL OR trim(total_deaths, ' ') = '' OR (regexp_full_match(trim(total_deaths, ' '), '[+-]?[0-9]+') AND try_cast(trim(total_deaths, ' ') AS BIGINT) IS NOT NULL))
    AND (new_deaths IS NULL OR trim(new_deaths, ' ') = '' OR (regexp_full_match(trim(new_deaths, ' '), '[+-]?[0-9]+') AND try_cast(trim(new_deaths, ' ') AS BIGINT) IS NOT NULL))
),
newest AS (
  SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY location, subregion, date ORDER BY loaded_at DESC, update_id DESC) = 1
),
corrected AS (
  SELECT continent, location, total_deaths FROM case_deaths c
  WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.location = c.location AND n.subregion IS NOT DISTINCT FROM c.subregion AND n.date = c.date)
  UNION ALL SELECT continent, location, total_deaths FROM newest
),
rows_of AS (
  SELECT 'before' AS state, continent, location, total_deaths FROM case_deaths
  UNION ALL SELECT 'after', continent, location, total_deaths FROM corrected
),
peaks AS (
  SELECT state, location, max(CASE WHEN trim(total_deaths, ' ') = '' THEN 0 ELSE CAST(trim(total_deaths, ' ') AS BIGINT) END) AS deaths
  FROM rows_of WHERE continent IS NOT NULL GROUP BY state, location
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY deaths DESC NULLS LAST, location) AS place FROM peaks
)
SELECT location, max(deaths) FILTER (WHERE state = 'before') AS deaths_before, max(place) FILTER (WHERE state = 'before') AS rank_before,
       max(deaths) FILTER (WHERE state = 'after') AS deaths_after, max(place) FILTER (WHERE state = 'after') AS rank_after
FROM ranked GROUP BY location
