-- Quarantined death counts, with those that are whole numbers in another notation. Exact for up to 18 digits before and after the point.
WITH bad AS (
  SELECT update_id, total_deaths, new_deaths, trim(total_deaths, ' ') AS t, trim(new_deaths, ' ') AS n FROM case_death_updates
  WHERE location IS NOT NULL AND date IS NOT NULL AND (
    (trim(total_deaths, ' ') <> '' AND NOT (regexp_full_match(trim(total_deaths, ' '), '[+-]?[0-9]+') AND try_cast(trim(total_deaths, ' ') AS BIGINT) IS NOT NULL))
    OR (trim(new_deaths, ' ') <> '' AND NOT (regexp_full_match(trim(new_deaths, ' '), '[+-]?[0-9]+') AND try_cast(trim(new_deaths, ' ') AS BIGINT) IS NOT NULL)))
),
numbers AS (
  SELECT *, CASE WHEN t = '' THEN 0 WHEN regexp_full_match(t, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(t AS DECIMAL(38, 18)) END AS td,
            CASE WHEN n = '' THEN 0 WHEN regexp_full_match(n, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(n AS DECIMAL(38, 18)) END AS nd
  FROM bad
),
whole AS (
  SELECT *, CASE WHEN td = trunc(td) THEN try_cast(td AS BIGINT) END AS tv, CASE WHEN nd = trunc(nd) THEN try_cast(nd AS BIGINT) END AS nv FROM numbers
)
SELECT update_id, tv AS total_deaths, nv AS new_deaths,
       (total_deaths IS NULL OR tv IS NOT NULL) AND (new_deaths IS NULL OR nv IS NOT NULL) AS repaired
FROM whole
