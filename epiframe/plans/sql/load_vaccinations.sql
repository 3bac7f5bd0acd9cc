-- The loaded vaccination table: every input row unchanged.
SELECT * FROM vaccinations
