-- National against district new cases for locations that report districts.
SELECT location, date, national_new_cases, district_new_cases, districts,
       national_new_cases - district_new_cases AS difference
FROM (
  SELECT location, date,
         sum(CASE WHEN subregion IS NULL THEN new_cases END) AS national_new_cases,
         sum(CASE WHEN subregion IS NOT NULL THEN new_cases END) AS district_new_cases,
         count(DISTINCT subregion) AS districts
  FROM case_deaths
  WHERE date IS NOT NULL
    AND location IN (SELECT location FROM case_deaths WHERE subregion IS NOT NULL)
  GROUP BY location, date
) t
