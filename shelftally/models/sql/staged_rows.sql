-- The staged rows of all typed files, repeats included.
WITH feed AS (FROM raw_products)
FROM ${staged_feed}
