-- Sales keys present in both store and online sales, with the rows holding them.
WITH shared AS (
    SELECT SalesKey AS k FROM fact_sales WHERE SalesKey IS NOT NULL
    INTERSECT
    SELECT OnlineSalesKey FROM fact_online_sales WHERE OnlineSalesKey IS NOT NULL
)
SELECT CAST((SELECT count(*) FROM shared) AS BIGINT) AS shared_keys,
       CAST((SELECT count(*) FROM fact_sales WHERE SalesKey IN (SELECT k FROM shared)) AS BIGINT) AS store_rows,
       CAST((SELECT count(*) FROM fact_online_sales WHERE OnlineSalesKey IN (SELECT k FROM shared)) AS BIGINT) AS online_rows
