-- Count text that is not a whole number, one row per row and column.
SELECT 'case_deaths' AS source_table, location, date, 'total_deaths' AS column_name, total_deaths AS raw_value FROM case_deaths WHERE total_deaths IS NOT NULL AND NOT (trim(total_deaths, ' ') = '' OR (regexp_full_match(trim(total_deaths, ' '), '[+-]?[0-9]+') AND try_cast(trim(total_deaths, ' ') AS BIGINT) IS NOT NULL))
UNION ALL
SELECT 'case_deaths' AS source_table, location, date, 'new_deaths' AS column_name, new_deaths AS raw_value FROM case_deaths WHERE new_deaths IS NOT NULL AND NOT (trim(new_deaths, ' ') = '' OR (regexp_full_match(trim(new_deaths, ' '), '[+-]?[0-9]+') AND try_cast(trim(new_deaths, ' ') AS BIGINT) IS NOT NULL))
UNION ALL
SELECT 'vaccinations' AS source_table, location, date, 'total_vaccinations' AS column_name, total_vaccinations AS raw_value FROM vaccinations WHERE total_vaccinations IS NOT NULL AND NOT (trim(total_vaccinations, ' ') = '' OR (regexp_full_match(trim(total_vaccinations, ' '), '[+-]?[0-9]+') AND try_cast(trim(total_vaccinations, ' ') AS BIGINT) IS NOT NULL))
UNION ALL
SELECT 'vaccinations' AS source_table, location, date, 'people_vaccinated' AS column_name, people_vaccinated AS raw_value FROM vaccinations WHERE people_vaccinated IS NOT NULL AND NOT (trim(people_vaccinated, ' ') = '' OR (regexp_full_match(trim(people_vaccinated, ' '), '[+-]?[0-9]+') AND try_cast(trim(people_vaccinated, ' ') AS BIGINT) IS NOT NULL))
UNION ALL
SELECT 'vaccinations' AS source_table, location, date, 'people_fully_vaccinated' AS column_name, people_fully_vaccinated AS raw_value FROM vaccinations WHERE people_fully_vaccinated IS NOT NULL AND NOT (trim(people_fully_vaccinated, ' ') = '' OR (regexp_full_match(trim(people_fully_vaccinated, ' '), '[+-]?[0-9]+') AND try_cast(trim(people_fully_vaccinated, ' ') AS BIGINT) IS NOT NULL))
UNION ALL
SELECT 'vaccinations' AS source_table, location, date, 'new_vaccinations' AS column_name, new_vaccinations AS raw_value FROM vaccinations WHERE new_vaccinations IS NOT NULL AND NOT (trim(new_vaccinations, ' ') = '' OR (regexp_full_match(trim(new_vaccinations, ' '), '[+-]?[0-9]+') AND try_cast(trim(new_vaccinations, ' ') AS BIGINT) IS NOT NULL))
UNION ALL
SELECT 'case_death_updates' AS source_table, location, date, 'total_deaths' AS column_name, total_deaths AS raw_value FROM case_death_updates WHERE total_deaths IS NOT NULL AND NOT (trim(total_deaths, ' ') = '' OR (regexp_full_match(trim(total_deaths, ' '), '[+-]?[0-9]+') AND try_cast(trim(total_deaths, ' ') AS BIGINT) IS NOT NULL))
UNION ALL
SELECT 'case_death_updates' AS source_table, location, date, 'new_deaths' AS column_name, new_deaths AS raw_value FROM case_death_updates WHERE new_deaths IS NOT NULL AND NOT (trim(new_deaths, ' ') = '' OR (regexp_full_match(trim(new_deaths, ' '), '[+-]?[0-9]+') AND try_cast(trim(new_deaths, ' ') AS BIGINT) IS NOT NULL))
