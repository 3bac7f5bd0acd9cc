-- Update rows that cannot be applied, with the first reason that applies.
SELECT update_id, reason FROM (
  SELECT update_id,
         CASE WHEN location IS NULL THEN 'missing_location'
              WHEN date IS NULL THEN 'missing_date'
              WHEN total_deaths IS NOT NULL AND NOT (trim(total_deaths, ' ') = '' OR (regexp_full_match(trim(total_deaths, ' '), '[+-]?[0-9]+') AND try_cast(trim(total_deaths, ' ') AS BIGINT) IS NOT NULL)) THEN 'bad_total_deaths'
              WHEN new_deaths IS NOT NULL AND NOT (trim(new_deaths, ' ') = '' OR (regexp_full_match(trim(new_deaths, ' '), '[+-]?[0-9]+') AND try_cast(trim(new_deaths, ' ') AS BIGINT) IS NOT NULL)) THEN 'bad_new_deaths'
         END AS reason
  FROM case_death_updates
) t WHERE reason IS NOT NULL
