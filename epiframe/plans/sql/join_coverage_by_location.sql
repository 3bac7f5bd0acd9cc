-- Case and vaccination rows per location and how many find a partner on (location, date).
WITH c AS (
  SELECT location, date, count(*) AS n FROM case_deaths
  WHERE continent IS NOT NULL AND location IS NOT NULL GROUP BY location, date
),
v AS (SELECT location, date, count(*) AS n FROM vaccinations WHERE location IS NOT NULL GROUP BY location, date),
j AS (
  SELECT coalesce(c.location, v.location) AS location, c.n AS cn, v.n AS vn
  FROM c FULL OUTER JOIN v ON c.location = v.location AND c.date = v.date
)
SELECT location,
       CAST(coalesce(sum(cn), 0) AS BIGINT) AS case_rows,
       CAST(coalesce(sum(vn), 0) AS BIGINT) AS vaccination_rows,
       CAST(coalesce(sum(CASE WHEN cn IS NOT NULL AND vn IS NOT NULL THEN cn END), 0) AS BIGINT) AS matched_case_rows,
       CAST(coalesce(sum(CASE WHEN NOT (cn IS NOT NULL AND vn IS NOT NULL) THEN cn END), 0) AS BIGINT) AS unmatched_case_rows,
       CAST(coalesce(sum(CASE WHEN NOT (cn IS NOT NULL AND vn IS NOT NULL) THEN vn END), 0) AS BIGINT) AS unmatched_vaccination_rows
FROM j GROUP BY location
