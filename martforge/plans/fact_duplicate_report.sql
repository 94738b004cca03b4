-- Exact repeats and multi-version keys in both sales facts.
SELECT 'fact_sales' AS table_name,
       CAST((SELECT count(*) FROM fact_sales) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM fact_sales)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_sales)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(DISTINCT SalesKey) FROM fact_sales) AS BIGINT) AS keys,
       CAST((SELECT count(*) FROM (SELECT SalesKey FROM (SELECT DISTINCT * FROM fact_sales) WHERE SalesKey IS NOT NULL GROUP BY SalesKey HAVING count(*) >= 2)) AS BIGINT) AS multi_version_keys
UNION ALL
SELECT 'fact_online_sales' AS table_name,
       CAST((SELECT count(*) FROM fact_online_sales) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM fact_online_sales)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM fact_online_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_online_sales)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(DISTINCT OnlineSalesKey) FROM fact_online_sales) AS BIGINT) AS keys,
       CAST((SELECT count(*) FROM (SELECT OnlineSalesKey FROM (SELECT DISTINCT * FROM fact_online_sales) WHERE OnlineSalesKey IS NOT NULL GROUP BY OnlineSalesKey HAVING count(*) >= 2)) AS BIGINT) AS multi_version_keys
