-- Per country and delay: deaths that many days later against cases, and the correlation of the pairs.
WITH days AS (
  SELECT rtrim(location, ' ') AS location, date, max(new_cases) AS cases,
         CAST(max(CASE WHEN trim(new_deaths, ' ') = '' THEN 0 ELSE CAST(trim(new_deaths, ' ') AS BIGINT) END) AS DOUBLE) AS deaths
  FROM case_deaths WHERE continent IS NOT NULL AND subregion IS NULL GROUP BY 1, 2
),
pairs AS (
  SELECT c.location, CAST(k AS INTEGER) AS delay_days, c.cases, d.deaths
  FROM days c CROSS JOIN range(0, 43) t(k) JOIN days d ON d.location = c.location AND d.date = c.date + CAST(k AS INTEGER)
  WHERE c.cases IS NOT NULL AND d.deaths IS NOT NULL
)
SELECT location, delay_days, count(*) AS pairs, sum(deaths) / nullif(sum(cases), 0) * 100 AS fatality_percentage,
       CASE WHEN min(cases) < max(cases) AND min(deaths) < max(deaths) THEN round(corr(cases, deaths), 6) END AS correlation
FROM pairs GROUP BY location, delay_days
