-- Cases as a percentage of population on every country row.
SELECT location, subregion, date, population, total_cases,
       (total_cases / NULLIF(population, 0)) * 100 AS population_infected_percentage
FROM case_deaths
WHERE continent IS NOT NULL
