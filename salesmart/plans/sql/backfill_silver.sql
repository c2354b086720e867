-- The sales of every load day that passes the date check, with geography.
WITH produtos_clean AS (SELECT * EXCLUDE (refused) FROM ${daily_sales} WHERE NOT refused)
SELECT * FROM ${located_sales}
