-- The undeclared values of the documents that reach silver.
SELECT * EXCLUDE (elements)
FROM ${extra_values}
WHERE bronze_id IN (SELECT bronze_id FROM ${silver_basic})
