-- Days on which a series' cumulative cases fall below the previous reported day.
WITH r AS (SELECT DISTINCT * FROM case_deaths WHERE date IS NOT NULL AND total_cases IS NOT NULL),
d AS (SELECT location, subregion, date, max(total_cases) AS m FROM r GROUP BY location, subregion, date),
p AS (
  SELECT location, subregion, date,
         lag(date) OVER (PARTITION BY location, subregion ORDER BY date) AS previous_date,
         lag(m) OVER (PARTITION BY location, subregion ORDER BY date) AS previous_total_cases
  FROM d
)
SELECT r.location, r.subregion, r.date, p.previous_date, p.previous_total_cases, r.total_cases,
       p.previous_total_cases - r.total_cases AS "drop"
FROM r JOIN p ON r.location = p.location AND r.subregion IS NOT DISTINCT FROM p.subregion AND r.date = p.date
WHERE r.total_cases < p.previous_total_cases
