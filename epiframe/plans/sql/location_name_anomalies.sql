-- Normal forms of location names with two or more raw spellings.
WITH n AS (
  SELECT location, count(*) AS r FROM (
    SELECT location FROM case_deaths UNION ALL SELECT location FROM vaccinations
  ) t WHERE location IS NOT NULL GROUP BY location
)
SELECT lower(regexp_replace(trim(nfc_normalize(location)), '\s+', ' ', 'g')) AS normal_name,
       count(*) AS spellings, CAST(sum(r) AS BIGINT) AS rows
FROM n GROUP BY normal_name HAVING count(*) >= 2
