-- Row and column counts of every warehouse table.
SELECT 'dim_channel' AS table_name, CAST((SELECT count(*) FROM dim_channel) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (DESCRIBE dim_channel)) AS INTEGER) AS columns
UNION ALL
SELECT 'dim_currency' AS table_name, CAST((SELECT count(*) FROM dim_currency) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (DESCRIBE dim_currency)) AS INTEGER) AS columns
UNION ALL
SELECT 'dim_customer' AS table_name, CAST((SELECT count(*) FROM dim_customer) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (DESCRIBE dim_customer)) AS INTEGER) AS columns
UNION ALL
SELECT 'dim_date' AS table_name, CAST((SELECT count(*) FROM dim_date) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (DESCRIBE dim_date)) AS INTEGER) AS columns
UNION ALL
SELECT 'dim_geography' AS table_name, CAST((SELECT count(*) FROM dim_geography) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (DESCRIBE dim_geography)) AS INTEGER) AS columns
UNION ALL
SELECT 'dim_product' AS table_name, CAST((SELECT count(*) FROM dim_product) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (DESCRIBE dim_product)) AS INTEGER) AS columns
UNION ALL
SELECT 'dim_product_category' AS table_name, CAST((SELECT count(*) FROM dim_product_category) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (DESCRIBE dim_product_category)) AS INTEGER) AS columns
UNION ALL
SELECT 'dim_product_subcategory' AS table_name, CAST((SELECT count(*) FROM dim_product_subcategory) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (DESCRIBE dim_product_subcategory)) AS INTEGER) AS columns
UNION ALL
SELECT 'dim_promotion' AS table_name, CAST((SELECT count(*) FROM dim_promotion) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (DESCRIBE dim_promotion)) AS INTEGER) AS columns
UNION ALL
SELECT 'dim_store' AS table_name, CAST((SELECT count(*) FROM dim_store) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (DESCRIBE dim_store)) AS INTEGER) AS columns
UNION ALL
SELECT 'fact_online_sales' AS table_name, CAST((SELECT count(*) FROM fact_online_sales) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (DESCRIBE fact_online_sales)) AS INTEGER) AS columns
UNION ALL
SELECT 'fact_sales' AS table_name, CAST((SELECT count(*) FROM fact_sales) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (DESCRIBE fact_sales)) AS INTEGER) AS columns
ORDER BY table_name
