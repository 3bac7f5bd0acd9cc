-- Rows arriving more than a week after their reporting day, per table and location.
SELECT source_table, location, count(*) AS rows, count(*) FILTER (WHERE lag > 7) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (
  SELECT 'case_deaths' AS source_table, location, date_diff('day', date, CAST(loaded_at AS DATE)) AS lag
  FROM case_deaths WHERE location IS NOT NULL AND date IS NOT NULL
  UNION ALL
  SELECT 'vaccinations', location, date_diff('day', date, CAST(loaded_at AS DATE))
  FROM vaccinations WHERE location IS NOT NULL AND date IS NOT NULL
) t
GROUP BY source_table, location
