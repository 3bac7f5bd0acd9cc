-- Monthly new cases from each day's figure as known a week after the month and as known today.
WITH d AS (
  SELECT rtrim(location, ' ') AS location, date, new_cases, loaded_at, CAST(date_trunc('month', date) AS DATE) AS month
  FROM (SELECT continent, location, subregion, date, new_cases, loaded_at FROM case_deaths
        UNION ALL SELECT continent, location, subregion, date, new_cases, loaded_at FROM case_death_updates)
  WHERE continent IS NOT NULL AND location IS NOT NULL AND date IS NOT NULL AND subregion IS NULL
),
final AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC, new_cases DESC NULLS LAST) = 1
),
early AS (
  SELECT * FROM d WHERE loaded_at < month + INTERVAL 1 MONTH + INTERVAL 7 DAY
  QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC, new_cases DESC NULLS LAST) = 1
),
m AS (
  SELECT f.location, f.month, sum(e.new_cases) AS first_cases, count(e.new_cases) AS first_days,
         sum(f.new_cases) AS final_cases, count(f.new_cases) AS final_days
  FROM final f LEFT JOIN early e ON e.location = f.location AND e.date = f.date GROUP BY f.location, f.month
)
SELECT *, (final_cases - first_cases) / nullif(first_cases, 0) * 100 AS revision_percentage FROM m
