-- Country rows with their continent, as written per continent.
SELECT continent, location, date, total_cases, new_cases, total_deaths, population
FROM case_deaths WHERE continent IS NOT NULL
