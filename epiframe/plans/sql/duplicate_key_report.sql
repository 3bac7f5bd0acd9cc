-- Keys on more than one row, with row and distinct-row counts.
SELECT 'case_deaths' AS source_table, location, subregion, date, count(*) AS row_count,
       count(DISTINCT (iso_code, continent, location, subregion, date, population, total_cases, new_cases,
                       new_cases_smoothed, total_deaths, new_deaths, reproduction_rate, icu_patients, loaded_at)) AS distinct_rows
FROM case_deaths GROUP BY location, subregion, date HAVING count(*) > 1
UNION ALL
SELECT 'vaccinations', location, CAST(NULL AS VARCHAR), date, count(*),
       count(DISTINCT (iso_code, continent, location, date, total_tests, new_tests, positive_rate, total_vaccinations,
                       people_vaccinated, people_fully_vaccinated, new_vaccinations, loaded_at))
FROM vaccinations GROUP BY location, date HAVING count(*) > 1
