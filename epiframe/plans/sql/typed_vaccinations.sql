-- Vaccination rows with dose and people counts as 64-bit integers.
SELECT iso_code, continent, location, date, total_tests, new_tests, positive_rate,
       CASE WHEN trim(total_vaccinations, ' ') = '' THEN 0 ELSE CAST(trim(total_vaccinations, ' ') AS BIGINT) END AS total_vaccinations, CASE WHEN trim(people_vaccinated, ' ') = '' THEN 0 ELSE CAST(trim(people_vaccinated, ' ') AS BIGINT) END AS people_vaccinated,
       CASE WHEN trim(people_fully_vaccinated, ' ') = '' THEN 0 ELSE CAST(trim(people_fully_vaccinated, ' ') AS BIGINT) END AS people_fully_vaccinated, CASE WHEN trim(new_vaccinations, ' ') = '' THEN 0 ELSE CAST(trim(new_vaccinations, ' ') AS BIGINT) END AS new_vaccinations,
       loaded_at
FROM vaccinations
