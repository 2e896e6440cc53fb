-- The staged rows of all typed files with their hashed keys.
WITH staged AS (FROM ${staged_rows})
FROM ${keyed_rows}
