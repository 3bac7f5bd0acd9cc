-- The loaded case table: every input row unchanged.
SELECT * FROM case_deaths
