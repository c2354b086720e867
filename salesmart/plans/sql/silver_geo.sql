-- The latest load day's sales with geography.
WITH produtos_clean AS ${silver_basic}
SELECT * FROM ${located_sales}
