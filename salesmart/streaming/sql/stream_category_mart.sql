-- The streamed mart ends up equal to the batch one.
SELECT * FROM ${mart_sales_by_category}
